"""Structured Streaming jobs: panel upserts, request answers and hourly demand.

Each job reads its source table as a file stream, keeps progress in a
checkpoint folder, and writes through ``foreachBatch`` into a sink that
skips epochs it has already published, so a restart neither loses nor
repeats a batch.
"""
