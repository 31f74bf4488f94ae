with listed as (
    select *,
        list_transform(
            [regexp_split_to_array(says[namespace || 'primaryKey'], '[,+]'),
                string_split(says[namespace || 'synonyms'], ';')],
            lambda items: list_transform(items, lambda item: regexp_replace(item, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        ).list_transform(lambda items: list_filter(items, lambda item, place:
            item != '' and place = list_position(list_transform(items, lambda other: lower(other)), lower(item))
        )) as lists
    from described
    anti join (select ontology_id, type as iri from declarations) using (ontology_id, iri)
    where type = 'owl:Class'
)
select ontology_id, iri, local_name, coalesce(says['rdfs:label'], local_name) as label, says['rdfs:comment'] as comment,
    says[namespace || 'physicalClassName'] as physical_table, says[namespace || 'subjectArea'] as subject_area,
    coalesce(array_to_string(lists[1], ','), '') as primary_key, coalesce(array_to_string(lists[2], ';'), '') as synonyms
from listed
