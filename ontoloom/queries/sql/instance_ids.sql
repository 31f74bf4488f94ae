with hashed as (
    select premise_key, count(*) as row_count,
        sha1(unhex('6f1d7c626a3e4e8e9a430b1c5b7e2f10')
            || encode(concat_ws(chr(31), 'Demo', 'instance', 'Premise', premise_key))) as digest
    from premises
    where premise_key is not null
    group by premise_key
)
select premise_key,
    concat_ws('-', digest[1:8], digest[9:12], '5' || digest[14:16],
        printf('%x', ('0x' || digest[17])::int % 4 + 8) || digest[18:20], digest[21:32]) as instance_id,
    'urn:ontology:demo#Premise/' || url_encode(premise_key) as iri, row_count
from hashed
