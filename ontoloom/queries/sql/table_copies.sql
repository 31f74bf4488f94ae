with layouts as (
    select lakehouse_id, table_schema, table_name, list_sort(list(distinct normal_name)) as names
    from typed_columns
    where normal_name != ''
    group by all
    having len(names) >= 5
)
select lakehouse_id, table_schema, table_name, first_value(lakehouse_id) over copies as first_lakehouse,
    first_value(table_schema) over copies as first_schema, first_value(table_name) over copies as first_table,
    count(*) over (partition by names) as group_size
from layouts
window copies as (partition by names order by lakehouse_id, table_schema nulls first, table_name)
qualify group_size > 1
