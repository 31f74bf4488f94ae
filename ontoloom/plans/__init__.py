"""End-to-end jobs: each takes input tables and an output folder."""
