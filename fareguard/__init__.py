"""Card fraud detection, booking analytics and dynamic pricing on Apache Spark."""

__version__ = "0.1.0"
