select ontology_id, s as iri, p, min(nullif(regexp_replace(o, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')) as value,
    min(o) filter (where o_kind = 'iri') as link
from triples
group by all
