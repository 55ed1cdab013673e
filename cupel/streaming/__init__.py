"""Structured Streaming jobs for the Bronze, Silver and Gold layers.

No job sets a watermark, because business records can arrive weeks late and must not be dropped.
"""
