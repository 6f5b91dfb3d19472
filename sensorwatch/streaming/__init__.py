"""Sinks and restartable streaming jobs."""
