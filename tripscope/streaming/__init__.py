"""Structured Streaming jobs that keep stored tables up to date.

Trips can arrive days late with no known bound, so the jobs use no watermarks and never drop late
data. Results are independent of batch order, batch size and restarts.
"""
