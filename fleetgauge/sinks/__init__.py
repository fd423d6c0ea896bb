"""Idempotent writers: a rerun produces the same output as a single run."""
