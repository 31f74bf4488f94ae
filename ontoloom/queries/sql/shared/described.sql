select ontology_id, iri, type, local_name, namespace, map(list(p), list(value)) as says,
    map(list(p), list(link)) as links
from declarations
join stated_values using (ontology_id, iri)
join (select ontology_id, namespace from ontology_headers) using (ontology_id)
where s_kind = 'iri' and namespace is not null
group by all
