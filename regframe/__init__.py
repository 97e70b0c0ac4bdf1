"""regframe: Spark jobs that turn captured licence-registry pages, feeds, batch exports and
logs into clean tables, reshape them, and report on their completeness and quality."""

__version__ = "0.1.0"
