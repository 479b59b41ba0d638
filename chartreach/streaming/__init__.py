"""Structured Streaming jobs that incrementally update stored tables.

Corrections arrive months after their chart date, so no job uses a watermark and late data is never
dropped. Results are independent of arrival order and micro-batch boundaries.
"""
