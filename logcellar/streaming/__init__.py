"""Structured Streaming jobs. Each starts a query and returns it.

With `interval_ms`, a job triggers a micro-batch at that interval until it is stopped. Without it,
the job processes all available data and then terminates.
"""
