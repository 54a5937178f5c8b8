"""Structured Streaming jobs over per-event-type message feeds."""
