"""Structured Streaming jobs: live counters, running word counts and ingestion."""
