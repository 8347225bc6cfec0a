"""Readers, writers and generators for the job's tables."""
