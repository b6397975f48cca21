"""Structured Streaming jobs: log files, ticket files, the load manifest and report refresh."""
