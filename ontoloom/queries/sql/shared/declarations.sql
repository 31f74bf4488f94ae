select distinct ontology_id, s as iri, s_kind, o as type, regexp_extract(s, '[^#/]*$') as local_name
from triples
where p = 'rdf:type' and o_kind = 'iri'
