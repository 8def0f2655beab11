"""Jobs that fit models on the measurement history. Each takes ``(spark, data_dir)``."""
