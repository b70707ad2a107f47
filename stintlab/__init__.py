"""Motor-racing timing and tire-strategy analytics on Apache Spark."""

__version__ = "0.1.0"
