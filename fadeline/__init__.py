"""Battery health analytics and remaining-life prediction on Apache Spark."""

__version__ = "0.1.0"
