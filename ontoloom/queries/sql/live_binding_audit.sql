with settings as (
    select definition_id, lakehouse_id, file_path[8:-6] as entity, generate_subscripts(lines, 1) as line_no,
        regexp_extract(regexp_replace(unnest(lines), '^[\s\pZ]+|\r', '', 'g'), '^(\w+): (.*)', ['name', 'value'])
            as setting
    from definitions join (select *, string_split(body, chr(10)) as lines from definition_files) using (definition_id)
    where stage = 'live' and file_path like 'tables/%.tmdl'
), bindings as (
    select definition_id, lakehouse_id, entity, setting.value as column_name,
        arg_min(setting.value, line_no) filter (where setting.name = 'schemaName') over whole as table_schema,
        arg_min(setting.value, line_no) filter (where setting.name = 'entityName') over whole as table_name,
        arg_max(regexp_replace(setting.value, '[\s\pZ]+$', ''), line_no) filter (where setting.name = 'dataType')
            over so_far as bound_type
    from settings
    window whole as (partition by definition_id, entity), so_far as (partition by definition_id, entity order by line_no)
    qualify setting.name = 'sourceColumn' and line_no = min(line_no) over (partition by definition_id, entity, setting)
), known as (
    select lakehouse_id, coalesce(table_schema, 'dbo') as table_schema, table_name, list(column_name) as names,
        list([column_name, logical_type]) filter (where logical_type is not null) as typed_names
    from (select * from typed_columns union all by name select * from catalog_columns where column_name is null)
    group by all
)
select definition_id, entity, column_name, table_schema, table_name, bound_type,
    case when names is null then 'table_missing'
        when list_count(names) = 0 then 'table_unreadable'
        when not list_contains(names, column_name) then 'column_missing'
        when list_contains(typed_names, [column_name, bound_type]) then 'ok'
        else 'type_changed' end as status
from bindings left join known using (lakehouse_id, table_schema, table_name)
