"""Streaming versions of the jobs, with checkpointed progress and idempotent sinks."""
