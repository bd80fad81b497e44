"""Structured Streaming jobs: continuous loads, live reports, arrival volume."""
