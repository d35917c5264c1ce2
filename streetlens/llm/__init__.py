"""Preparing text corpora for training: cleaning, deduplication, scans, encoding and sharding.

Operators take and return DataFrames; ``queries`` applies each to the landed tables.
"""
