"""Air-quality analytics for any number of cities, on Apache Spark."""

__version__ = "0.1.0"
