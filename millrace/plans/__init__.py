"""Execution utilities: scoped configuration and caching, concurrent jobs, plan inspection."""
