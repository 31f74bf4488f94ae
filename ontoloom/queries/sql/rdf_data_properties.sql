select ontology_id, class_iri, iri, coalesce(says['rdfs:label'], local_name) as label,
    says[namespace || 'physicalDataPropertyName'] as physical_name, says[namespace || 'sqlDataType'] as sql_type,
    says['rdfs:comment'] as comment,
    regexp_replace(regexp_extract(says['rdfs:range'], '[^#/]*$'), '^xsd:', '') as xsd_range,
    case when xsd_range in ('integer', 'int', 'long', 'short', 'byte', 'nonNegativeInteger', 'positiveInteger',
            'negativeInteger', 'nonPositiveInteger', 'unsignedInt', 'unsignedLong') then 'int64'
        when xsd_range in ('decimal', 'double', 'float') then 'double'
        when xsd_range in ('date', 'dateTime', 'dateTimeStamp') then 'dateTime'
        when xsd_range = 'boolean' then 'boolean'
        else 'string' end as declared_type,
    row_number() over (partition by ontology_id, class_iri order by label, iri)::int as pos
from described
join (select distinct ontology_id, s as iri, o as class_iri from triples where p = 'rdfs:domain')
    using (ontology_id, iri)
join (select ontology_id, iri as class_iri from rdf_classes) using (ontology_id, class_iri)
where type = 'owl:DatatypeProperty'
