"""Feature preprocessing stages that are fitted on training data, saved and applied to new data."""
