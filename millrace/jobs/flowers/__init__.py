"""Flower image jobs: ingestion, training caches and classifiers."""
