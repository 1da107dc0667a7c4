"""Structured Streaming jobs that incrementally update tables as claims and submissions arrive.

Claims can arrive months late and be redelivered at any time, so the jobs use no watermarks and
never drop late data. Final results are independent of arrival order and micro-batch boundaries.
"""
