with statements as (
    select subscriber_key, unnest([
        ['rdf:type', 'urn:ontology:demo#Subscriber', null],
        ['Nickname', nickname, 'xsd:string'],
        ['Joined%20On', joined_on || 'T00:00:00', 'xsd:dateTime'],
        ['Credit%20Limit', credit_limit::varchar, 'xsd:double'],
        ['Line%20Count', line_count::varchar, 'xsd:integer'],
        ['Paperless', paperless::varchar, 'xsd:boolean'],
        ['LivesAt', 'urn:ontology:demo#Premise/' || url_encode(home), null],
        ['HasParent', 'urn:ontology:demo#Subscriber/' || parent, null]]) as said
    from current_subscribers
    left join (select distinct premise_key as home from premises) on home = home_premise_key
    left join (select subscriber_key as parent from current_subscribers) on parent = parent_key
)
select 'urn:ontology:demo#Subscriber/' || subscriber_key as s,
    if(said[1] = 'rdf:type', '', 'urn:ontology:demo#') || said[1] as p, said[2] as o,
    if(said[3] is null, 'iri', 'literal') as o_kind, said[3] as datatype
from statements
where o is not null
