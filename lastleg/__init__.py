"""PySpark analytics for last-mile delivery event logs."""

__version__ = "0.1.0"
