"""scoreline: football feed snapshots to clean tables and league rankings, on Spark."""

__version__ = "0.1.0"
