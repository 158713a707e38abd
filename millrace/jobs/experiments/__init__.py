"""Jobs that analyze experiment tracking logs: runs, registry events and predictions."""
