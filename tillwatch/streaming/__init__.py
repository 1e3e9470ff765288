"""Structured Streaming jobs whose results don't depend on arrival order, batching or restarts.

Each job stores its tables and checkpoint in one output directory, and resumes when restarted with
the same directory. No watermark is set because late data must never be dropped.
"""
