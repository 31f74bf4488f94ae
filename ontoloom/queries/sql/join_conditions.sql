with matched as (
    select *, regexp_extract(
        join_condition,
        '^[\s\pZ]*(?:[\pL\pN_$#]+\.)*([\pL\pN_$#]+)\.([\pL\pN_$#]+)[\s\pZ]*='
            || '[\s\pZ]*(?:[\pL\pN_$#]+\.)*([\pL\pN_$#]+)\.([\pL\pN_$#]+)[\s\pZ]*$',
        ['left_table', 'left_column', 'right_table', 'right_column']) as sides
    from rdf_object_properties
)
select ontology_id, iri,
    case when join_condition is null then 'missing' when sides.left_table != '' then 'parsed' else 'unparseable' end
        as status,
    nullif(sides.left_table, '') as left_table, nullif(sides.left_column, '') as left_column,
    nullif(sides.right_table, '') as right_table, nullif(sides.right_column, '') as right_column
from matched
