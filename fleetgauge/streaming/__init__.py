"""Structured Streaming jobs over the live meter, flow and packet feeds."""
