"""Structured Streaming jobs that incrementally update stored result tables.

Facts can arrive weeks late and must still be counted, so none of these jobs sets a watermark.
Results are independent of batch order, batch size and restarts.
"""
