select definition_id as build_id,
    case when not has_model then 'no_definition'
        when create_folder and folder_spec is null then 'bad_options'
        when forced or report_unresolved is null then 'ok'
        when report_unresolved != 0 then 'unresolved'
        when report_sha256 is distinct from sha256 then 'changed'
        else 'ok' end as verdict,
    if(report_unresolved is null, null, report_sha256 is not distinct from sha256) as matches_report
from definitions join fingerprints using (definition_id)
where stage = 'build'
