"""Tillbook: idempotent warehouse loads, reports and analytics for retail invoice feeds, built on PySpark."""

__version__ = "0.1.0"
