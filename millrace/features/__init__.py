"""Time-window aggregations, keyed feature tables and feature lookups."""
