"""Helpers for mitigating data skew and checkpointing results to survive executor loss."""
