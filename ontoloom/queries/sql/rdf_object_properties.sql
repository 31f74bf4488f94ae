select link.ontology_id, link.iri, link.local_name, coalesce(says['rdfs:label'], link.local_name) as label,
    links['rdfs:domain'] as domain_iri, links['rdfs:range'] as range_iri,
    says[namespace || 'joinCondition'] as join_condition, says[namespace || 'cardinality'] as cardinality,
    says['rdfs:comment'] as comment,
    (case when ends_with(link.local_name[2:], '_' || target.local_name)
        then left(link.local_name, -length(target.local_name) - 1) else link.local_name end)
        .replace('_', '').regexp_replace('[^A-Za-z0-9]+', '_', 'g').trim('_')
        .regexp_replace('^([0-9]|$)', 'Rel_\1').trim('_') as base_name
from described link
left join rdf_classes target on target.ontology_id = link.ontology_id and target.iri = links['rdfs:range']
where type = 'owl:ObjectProperty'
