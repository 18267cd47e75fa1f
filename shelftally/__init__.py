"""Month-end stock analytics for pharmacy chains, as PySpark DataFrame jobs."""

__version__ = "0.1.0"
