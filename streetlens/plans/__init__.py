"""Batch plans: daily archive, rollup and merge, backfill, and topic ingestion."""
