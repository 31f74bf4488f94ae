with literals as (
    select distinct ontology_id, s as iri, p, regexp_extract(p, '[^#/]*$') as field,
        regexp_replace(o, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') as text
    from triples
    where o_kind = 'literal'
), typed as (
    select *,
        if(field = 'usageCount' and text ~ '^[+-]?[0-9]+$', try_cast(text as bigint), null) as whole,
        if(field = 'relevance' and text ~ '^[+-]?[0-9]+(\.[0-9]+)?$', try_cast(text as double), null) as fraction,
        if(field = 'approvedAt' and text ~ '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d$',
            try_cast(text as timestamp), null) as moment,
        if(field = 'isCurrent' and text in ('true', '1', 'false', '0'), text in ('true', '1'), null) as flag
    from literals
)
select ontology_id, iri, min(text) filter (where p = 'rdfs:label' and text != '') as label, min(whole) as usage_count,
    min(fraction) as relevance, min(moment) as approved_at, min(flag) as is_current,
    count(*) filter (where field in ('usageCount', 'relevance', 'approvedAt', 'isCurrent'))
        - count(whole) - count(fraction) - count(moment) - count(flag) as invalid_values
from declarations left join typed using (ontology_id, iri)
where type = 'owl:NamedIndividual' and s_kind = 'iri'
group by ontology_id, iri
