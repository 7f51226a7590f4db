"""Structured Streaming jobs: running country counts, the live salary report,
per-minute device statistics and the live browser-usage table."""
