"""Apply bindings to the rows of the bound tables."""
