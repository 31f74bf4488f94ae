select record_id, district_code, plot_no,
    sha256(length(district_code) || ':' || district_code || length(plot_no::varchar) || ':' || plot_no) as surrogate_key,
    if(surrogate_key is null, null, count(*) over (partition by district_code, plot_no)) as rows_with_key
from premises
