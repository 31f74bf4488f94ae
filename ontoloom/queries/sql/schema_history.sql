with log_lines as (
    select lakehouse_id, file_path, unnest(lines) as line, generate_subscripts(lines, 1) as line_no
    from (
        select distinct lakehouse_id, file_path, string_split(try(decode(body)), chr(10)) as lines
        from lake_files
        where regexp_matches(file_path, '/_delta_log/[0-9]{20}\.json$'))
), commits as (
    select lakehouse_id, regexp_replace(file_path, '/_delta_log/[^/]*$', '') as table_path,
        left(right(file_path, 25), 20)::bigint as version,
        arg_max_null(try(json_extract(line ->> '$.metaData.schemaString', '$.fields')::json[]), line_no) as fields
    from log_lines
    where try(json_type(line, '$.metaData')) = 'OBJECT'
    group by all
), listed as (
    select *, list_transform(fields, lambda field: field ->> '$.name') as names,
        list_transform(fields, lambda field: coalesce(field ->> '$.type.type', field ->> '$.type')) as types
    from commits
    where fields is not null
), paired as (
    select *, lag(version) over log as previous_version, lag(names) over log as old_names,
        lag(types) over log as old_types
    from listed
    window log as (partition by lakehouse_id, table_path order by version)
)
select lakehouse_id, table_path, version, previous_version, len(fields) as column_count,
    len(list_distinct(names)) - len(kept) as added,
    len(list_distinct(old_names)) - len(kept) as removed,
    len(list_filter(kept, lambda name: types[list_position(names, name)] != old_types[list_position(old_names, name)]))
        as retyped
from (select *, if(old_names is null, null, list_intersect(names, old_names)) as kept from paired)
