"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must still be counted, so late data is never dropped. Each job keeps
a small aggregate per key, and its result does not depend on arrival order, batch sizes or restarts.
"""
