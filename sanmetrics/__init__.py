"""PySpark performance analytics for storage arrays and Fibre Channel switches."""

__version__ = "0.1.0"
