"""Structured Streaming jobs over the landing folder and the queue tables.

Every job checkpoints, writes through idempotent sinks (file sinks, or per-epoch folders from
``foreachBatch``) and reuses the batch operators, so stream output equals batch output.
"""
