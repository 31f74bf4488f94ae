with per_label as (
    select ontology_id, lower(physical_name) as physical_key, label, count(*) as times, min((class_iri, pos)) as met
    from rdf_data_properties
    where physical_name is not null
    group by all
)
select ontology_id, physical_key, first(label order by times desc, met) as label, sum(times)::bigint as uses,
    max(times) as label_uses, count(*) as distinct_labels
from per_label
group by all
