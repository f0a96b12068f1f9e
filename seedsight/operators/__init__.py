"""Reusable DataFrame operators: deduplication, name resolution,
sequencing and round labelling, outcome flags, profiles and clustering."""
