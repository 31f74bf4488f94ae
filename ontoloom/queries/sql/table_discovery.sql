with located as (
    select lakehouse_id, string_split(file_path, '/') as parts, if(schema_enabled, 3, 2) as levels
    from (select distinct lakehouse_id, file_path from lake_files) join lakehouses using (lakehouse_id)
), below_tables as (
    select lakehouse_id, if(levels = 3, parts[2], null) as table_schema, parts[levels] as table_name,
        if(len(parts) = levels + 2 and parts[-2] = '_delta_log', parts[-1], null) as log_file
    from located
    where parts[1] = 'Tables' and len(parts) > levels
)
select lakehouse_id, table_schema, table_name, count(log_file) as log_files,
    max(try_cast(regexp_extract(log_file, '^([0-9]{20})\.json$', 1) as bigint)) as last_commit, false as refused
from below_tables
group by all
union all
select distinct lakehouse_id, null, null, null, null, true
from located anti join below_tables using (lakehouse_id)
