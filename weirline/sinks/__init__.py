"""Output sinks: append-only feeds and keyed tables in Parquet, with exactly-once writes."""
