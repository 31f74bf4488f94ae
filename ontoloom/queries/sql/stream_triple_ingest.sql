select ontology_id, sum(copies)::bigint as received, count(*) as stored, count(distinct s) as subjects,
    min(earliest) as first_stated, max(earliest) as last_new
from (
    select ontology_id, s, count(*) as copies, min(stated_at) as earliest
    from triples
    group by ontology_id, s, s_kind, p, o, o_kind, datatype, lang)
group by ontology_id
