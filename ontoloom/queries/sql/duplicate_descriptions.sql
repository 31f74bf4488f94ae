select ontology_id, trim(regexp_replace(o, '[\s\pZ]+', ' ', 'g')) as description, count(distinct s) as subject_count,
    count(distinct o) as spelling_count, min(s) as first_subject
from triples
where p = 'rdfs:comment' and o_kind = 'literal' and description != ''
group by all
having subject_count > 1
