"""Readers and writers for input tables, JSONL, CSV, versioned tables and scratch storage."""
