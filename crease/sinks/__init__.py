"""Writing results: versioned tables, keyed upserts and CSV reports."""
