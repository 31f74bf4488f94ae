with recursive walks as (
    select folder_id, workspace_id, folder_name as path, [folder_id] as visited, parent_id from workspace_folders
    union all
    select walks.folder_id, walks.workspace_id, above.folder_name || '/' || path,
        list_append(visited, above.folder_id), above.parent_id
    from walks
    join workspace_folders above on above.folder_id = walks.parent_id and above.workspace_id = walks.workspace_id
    where not list_contains(visited, above.folder_id)
)
select folder_id, workspace_id, path, len(visited)::int as depth,
    case when parent_id is null then 'root' when list_contains(visited, parent_id) then 'cycle'
        else 'missing_parent' end as ending
from walks
qualify depth = max(depth) over (partition by folder_id)
