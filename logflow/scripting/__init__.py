"""User-defined Python destinations and probes for log pipelines.

Spark handles template rendering, field lookups and casts. Only the user's function runs per
record, over Arrow batches within each task.
"""
