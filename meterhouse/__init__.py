"""Spark pipelines that turn raw building telemetry into warehouse tables, reports and models."""

__version__ = "0.1.0"
