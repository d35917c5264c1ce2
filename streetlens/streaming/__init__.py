"""Structured Streaming jobs: live-table upserts, windows, alerts and running totals."""
