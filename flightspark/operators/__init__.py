"""DataFrame-to-DataFrame operators of the flight jobs."""
