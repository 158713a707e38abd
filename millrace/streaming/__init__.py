"""Structured Streaming sources and sinks with exactly-once semantics across restarts."""
