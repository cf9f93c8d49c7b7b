"""Scheduler entry points for multi-stage jobs."""
