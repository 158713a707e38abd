"""Model training, evaluation and explainability on Spark."""
