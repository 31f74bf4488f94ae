"""Persist intermediate tables and job outputs on shared storage."""
