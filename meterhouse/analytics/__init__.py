"""Consumption, operation and fault analytics over silver readings and deduplicated events."""
