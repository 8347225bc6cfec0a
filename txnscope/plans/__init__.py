"""Whole jobs: the batch pipeline and one entry point per query."""
