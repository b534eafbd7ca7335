"""Hospital readmission analytics on Spark, from raw claim files to published measures."""

__version__ = "0.1.0"
