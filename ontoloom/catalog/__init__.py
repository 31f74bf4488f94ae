"""Audits and comparisons of physical catalogs."""
