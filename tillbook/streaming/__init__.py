"""Streaming jobs that incrementally update stored tables as fact data arrives.

POS rows can arrive weeks late and must not be dropped, so these jobs do not use watermarks.
Long-lived state is stored in tables, and each micro-batch reads only the subset it needs.
"""
