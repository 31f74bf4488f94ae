"""Generic DataFrame operators with no ontology-specific logic, such as ranking, graph traversal and digests."""
