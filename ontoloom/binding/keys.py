"""Key columns that identify rows throughout binding."""

# Identifies a run: one ontology bound under one policy. Runs are independent of each other.
RUN_KEY = ["ontology_id", "policy"]
# Identifies a class within a run.
CLASS_KEY = [*RUN_KEY, "class_iri"]
# Identifies a class across all runs of its ontology.
SOURCE_CLASS_KEY = ["ontology_id", "class_iri"]
# Identifies a physical table. Binding stores it in the struct column ``table``, where null schemas compare as equal.
TABLE_KEY = ["lakehouse_id", "table_schema", "table_name"]
