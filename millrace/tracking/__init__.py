"""Experiment tracking, model packaging and the model registry, backed by append-only tables."""
