"""Structured Streaming jobs over the incident feed, the correction feed and the stage log.

Every job keeps its progress in a checkpoint folder and writes idempotently,
so a stop and restart at any point neither loses nor double-counts rows.
"""
