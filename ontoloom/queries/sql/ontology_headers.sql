with found as (
    select ontology_id, min(iri) filter (where type = 'owl:Ontology') as iri,
        min(iri) filter (where type = 'owl:AnnotationProperty' and local_name = 'physicalClassName') as annotation
    from declarations
    where s_kind = 'iri'
    group by all
)
select ontology_id, iri, value as label,
    coalesce(nullif(vocab_ns, ''), regexp_replace(annotation, 'physicalClassName$', ''), rtrim(iri, '#/') || '#')
        as namespace,
    coalesce(
        nullif(display_name, ''),
        coalesce(value, '').regexp_replace('[^A-Za-z0-9]+', '_', 'g').trim('_')
            .regexp_replace('^([0-9]|$)', 'Ontology_\1').trim('_')) as name
from ontologies
left join found using (ontology_id)
left join (select * from stated_values where p = 'rdfs:label') using (ontology_id, iri)
