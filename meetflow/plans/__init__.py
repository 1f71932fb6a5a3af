"""Whole queries: rolling reports, documents, lookups and table jobs."""
