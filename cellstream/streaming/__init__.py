"""Structured Streaming jobs: micro-batch runners, idempotent sinks and stateful jobs."""
