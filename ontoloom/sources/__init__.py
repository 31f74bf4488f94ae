"""Readers that parse files into tables of triples, catalog columns and definition objects."""
