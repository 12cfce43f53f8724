"""Structured Streaming jobs that incrementally update the batch results as rows arrive.

The jobs use no watermarks, because late data is always accepted. Each produces the same final tables
regardless of arrival order and micro-batch boundaries, and resumes from its output directory on restart.
"""
