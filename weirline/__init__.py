"""PySpark batch and streaming jobs for a network of water-monitoring stations."""

__version__ = "0.2.0"
