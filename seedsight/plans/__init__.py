"""Composite jobs: cleaning, matchups, profiles, archetypes and reports."""
