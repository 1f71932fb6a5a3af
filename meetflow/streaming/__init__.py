"""Structured Streaming jobs over the raw RSVP log, their sinks and checkpoints.

The raw log is landed once, each log position exactly once, into a log table;
the reports and views then read that table as a stream. Every sink is
idempotent per micro-batch, so a batch replayed after a failure rewrites the
same rows, and every job resumes from its own checkpoint.
"""
