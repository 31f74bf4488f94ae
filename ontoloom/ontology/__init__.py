"""Extract classes, properties and annotations from ontology triples."""
