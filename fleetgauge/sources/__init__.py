"""Readers for tables, the meter archive and the inventory database, with schema validation."""
