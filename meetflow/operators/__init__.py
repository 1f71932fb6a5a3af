"""DataFrame -> DataFrame steps: decode, enrich, windows, aggregates and views."""
