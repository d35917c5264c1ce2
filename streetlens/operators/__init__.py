"""DataFrame operators: enrichment, live tables, rollups, serving, analytics and data quality."""
