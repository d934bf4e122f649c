"""Structured Streaming jobs that update warehouse tables as files and quotes arrive.

The jobs do not use watermarks, because late data must never be dropped. State that would grow
unbounded in the state store is kept in partitioned tables instead, and each micro-batch reads only
the partitions it needs. Every step is idempotent, so micro-batches are safe to replay.
"""
