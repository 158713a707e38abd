"""Weather station reports: date range extracts, summary statistics and streaming upserts."""
