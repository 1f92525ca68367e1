"""Cost and reliability analytics over HTTP request logs, on PySpark."""

__version__ = "0.1.0"
