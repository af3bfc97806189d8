"""Discount, margin and customer-segment analytics for retail orders, on PySpark."""

__version__ = "0.2.0"
