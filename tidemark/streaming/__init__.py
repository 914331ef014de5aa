"""Structured Streaming jobs over landed files.

Every job keeps its progress in a streaming checkpoint and writes each
micro-batch under its own ``batch_id`` partition with dynamic overwrite, so a
batch replayed after a crash replaces exactly what it wrote before and a
restart neither loses nor duplicates rows.
"""
