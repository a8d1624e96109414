"""Structured Streaming jobs that update tables incrementally.

No job sets a watermark, because corrections arrive weeks late and must still be applied. Each
converges to the same output regardless of arrival order, batch boundaries or restarts.
"""
