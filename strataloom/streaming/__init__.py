"""Structured Streaming jobs.

Each job stores its checkpoint and tables under one output folder. ``start`` processes the available data and stops,
or keeps running if given an ``interval`` such as ``"1 minute"``. Restarting with the same folder resumes from the
checkpoint.
"""
