"""Input sources: stored tables, file streams, ordered replays and broker topics."""
