with sizes as (
    select definition_id, stage, workspace_id, display_name,
        coalesce(list(file_path[10:-6] order by file_path[10:-6]) filter (where file_path like 'entities/%.tmdl'), [])
            as names,
        sum(if(file_path like 'entities/%.tmdl', len(regexp_extract_all(body, '(?m)^\tproperty ')), 0))::bigint
            as properties,
        sum(if(file_path = 'entityRelationships.tmdl', len(regexp_extract_all(body, '(?m)^entityRelationship ')), 0))
            ::bigint as relationships
    from definitions left join definition_files using (definition_id)
    group by all
), pairs as (
    select build, live, list_filter(live.names, lambda name: not list_contains(build.names, name)) as removed
    from sizes build join sizes live using (workspace_id, display_name)
    where build.stage = 'build' and live.stage = 'live'
)
select build.definition_id as build_id, live.definition_id as live_id,
    len(live.names) as entities_before, len(build.names) as entities_after,
    live.properties as properties_before, build.properties as properties_after,
    live.relationships as relationships_before, build.relationships as relationships_after,
    len(build.names) - len(live.names) + len(removed) as entities_added, len(removed) as entities_removed,
    coalesce(array_to_string(removed[:15], ', '), '') as removed_preview, len(removed[16:]) as removed_more
from pairs
