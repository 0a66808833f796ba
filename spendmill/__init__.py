"""Ad-spend and sales analytics for many online shops, on Apache Spark."""

__version__ = "0.1.0"
