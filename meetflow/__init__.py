"""meetflow: rolling reports, keyed views and lookups over an event-RSVP feed, on Spark.

The package is organised by what a piece of code does:

* ``sources``   - readers for the feed, the raw log and the two dimensions;
* ``functions`` - column expressions (time labels, single-entry maps, JSON);
* ``operators`` - DataFrame -> DataFrame steps (decode, enrich, windows, views);
* ``plans``     - whole queries: reports, lookups and the published documents;
* ``streaming`` - Structured Streaming jobs, their sinks and checkpoints.

Every operator works on batch DataFrames; the window and view operators also
work on streaming DataFrames, so one definition serves both.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
