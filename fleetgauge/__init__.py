"""Spark jobs for analysing private cloud monitoring data."""
