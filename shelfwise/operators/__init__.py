"""Table operators: enrichment joins, reports, quality checks, feed handling, reconciliation."""
