"""Batch ETL jobs: landing, decoding, feature tables and merges."""
