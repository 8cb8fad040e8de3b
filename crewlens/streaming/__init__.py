"""Structured Streaming jobs: export ingestion, award activity and latest timecards."""
