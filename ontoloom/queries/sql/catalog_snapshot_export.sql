select lakehouse_id, table_schema, table_name,
    row_number() over (partition by lakehouse_id, table_schema order by table_name)::int as table_pos,
    count(column_name) as column_count,
    string_agg(column_name || ':' || coalesce(data_type, 'string'), '|' order by ordinal, column_name) as column_list
from (select distinct * from catalog_columns)
where table_schema is null or lower(table_schema) in ('curated', 'mart')
group by lakehouse_id, table_schema, table_name
