"""Structured Streaming jobs: game records ingested as they are delivered,
running tournament tallies, and statistics snapshots merged as they land."""
