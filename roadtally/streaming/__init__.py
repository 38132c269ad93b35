"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, and returns a ``Stream``. Records
may arrive days late and must still be counted, so watermarks are opt-in.
"""
