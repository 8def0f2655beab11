"""Column expressions for strict JSON, 32-bit arithmetic, UTC timestamps and geospatial data."""
