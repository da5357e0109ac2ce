"""Idempotent jobs that connect operators to their inputs and outputs."""
