"""Runnable jobs: each reads a dataset folder and returns (or writes) one result.

Every job has the signature ``job(spark, folder) -> DataFrame`` so that it can
be scheduled, benchmarked and tested the same way.  Jobs only wire tables to
operators; the logic lives in ``tidemark.operators`` and ``tidemark.streaming``.
"""
