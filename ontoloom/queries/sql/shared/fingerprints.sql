select definition_id,
    sha256(coalesce(string_agg(file_path || chr(0) || body || chr(0), '' order by string_split(file_path, '/')), ''))
        as sha256,
    count(file_path) as file_count, coalesce(sum(strlen(body)), 0)::bigint as byte_count,
    count(*) filter (where file_path = 'model.tmdl') > 0 as has_model
from definitions left join definition_files using (definition_id)
group by all
