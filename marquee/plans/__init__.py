"""Warehouse jobs composed from operators; each public job takes ``(spark, folder)``."""
