"""Incremental jobs that update stored tables by writing only what changed.

Each increment is one atomic, idempotent commit: a partial failure leaves the tables unchanged, and
reapplying an increment is a no-op.
"""
