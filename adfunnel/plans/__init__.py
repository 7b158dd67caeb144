"""Idempotent batch jobs that take table locations and parameters."""
