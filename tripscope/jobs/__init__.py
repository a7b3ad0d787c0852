"""Idempotent batch jobs that read inputs and write their outputs under a single directory."""
