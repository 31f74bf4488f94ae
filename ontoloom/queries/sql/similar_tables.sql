with listed as (
    select *, count(*) over (partition by lakehouse_id, table_schema, table_name) as width,
        dense_rank() over (order by lakehouse_id, table_schema nulls first, table_name) as place
    from (select distinct lakehouse_id, table_schema, table_name, normal_name from typed_columns where normal_name != '')
    qualify width >= 5
)
select a.lakehouse_id as lakehouse_a, a.table_schema as schema_a, a.table_name as table_a,
    b.lakehouse_id as lakehouse_b, b.table_schema as schema_b, b.table_name as table_b,
    count(*) / (max(a.width + b.width) - count(*)) as similarity
from listed a join listed b on a.normal_name = b.normal_name and a.place < b.place
group by all
having similarity >= 0.8
