"""Readers and writers for manifests, raw exports, summaries, cohorts and stored tables."""
