"""Batch jobs that publish reports, documents, archives and incrementally updated tables."""
