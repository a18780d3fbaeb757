"""Structured Streaming jobs that update tables incrementally from files in a landing directory.

Sales can arrive months late and must not be dropped, so no job uses a watermark. State never
expires and is kept in tables rather than Spark's state store. This lets each micro-batch be
pre-aggregated before its shuffle, and lets the number of tasks scale with the batch size.
"""
