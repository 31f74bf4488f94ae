select lakehouse_id, table_schema, table_name, normal_name, count(*) as name_count,
    string_agg(column_name, '|' order by column_name) as names,
    count(distinct trim(regexp_replace(column_name, '[^A-Za-z0-9]+', '_', 'g'), '_')) as identifier_count
from typed_columns
where normal_name != ''
group by all
having count(*) > 1
