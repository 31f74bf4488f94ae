"""Bind classes to tables, properties to columns and object properties to foreign keys."""
