"""Structured Streaming jobs: continuous trip cleaning and a continuously updated daily report."""
