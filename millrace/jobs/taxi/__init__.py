"""Taxi trips: window features, training sets and the fare model."""
