"""Readers for the feed tables, the raw log and the dimensions."""
