"""Structured Streaming versions of the audit checks.

Sources are folders of Parquet files that grow by new files; every query
keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off and its sink holds each output row exactly once.
"""
