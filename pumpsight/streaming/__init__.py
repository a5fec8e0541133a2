"""Structured Streaming versions of ingestion, merging, alerting and scoring.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off; sinks are either Spark's exactly-once file sink or
idempotent merges keyed by the micro-batch id.
"""
