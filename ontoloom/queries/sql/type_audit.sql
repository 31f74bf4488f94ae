select lakehouse_id, base_type, logical_type, count(*) as column_count,
    count(distinct [table_schema, table_name]) as table_count
from typed_columns
group by all
