"""Consumption and failure models, trained with Spark ML or fitted with DataFrame aggregations."""
