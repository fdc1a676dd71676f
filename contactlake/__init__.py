"""Clean, join, search and profile public-sector contact data on Apache Spark."""

__version__ = "0.1.0"
