"""Brute-force reference implementations of the jobs on lists of dicts, used to verify Spark results in tests."""
