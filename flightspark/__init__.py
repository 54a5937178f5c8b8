"""Batch and streaming flight analytics on Spark.

The package turns a raw airport reference file into an airport dimension with
time zones, puts the local clock times of flights on one UTC timeline, expands
flights into departure, take-off and arrival events, and reports per-airport
delay statistics over sliding event-time windows.  Every transform is a
function from DataFrame to DataFrame (or Column to Column), so the same code
runs on tables and on Structured Streaming sources.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
