select ontology_id, acronym, count(*) as label_count
from (
    select ontology_id, unnest(list_distinct(regexp_split_to_array(label, '[\s\pZ/_-]+'))) as acronym
    from (select ontology_id, label from rdf_classes union all select ontology_id, label from rdf_data_properties))
where regexp_full_match(acronym, '[\p{Lu}\p{Lo}\p{Lm}]{2,}') and regexp_matches(acronym, '\p{Lu}')
group by all
