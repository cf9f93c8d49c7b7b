"""Medallion data lake: bronze (all messages), silver (valid readings) and gold (hourly and daily rollups)."""
