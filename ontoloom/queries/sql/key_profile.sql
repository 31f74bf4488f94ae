with keyed(key_name, parts) as (
    select 'subscriber', [subscriber_key::varchar] from subscribers
    union all select 'subscriber_version', [subscriber_key::varchar, updated_at::varchar] from subscribers
    union all select 'premise', [premise_key] from premises
    union all select 'plot', [district_code, plot_no::varchar] from premises
    union all select 'order', [o_orderkey::varchar] from orders
    union all select 'order_line', [l_orderkey::varchar, l_linenumber::varchar] from lineitem
), counted as (
    select key_name, count(*) as all_rows, if(list_count(parts) = len(parts), count(*), 0) as keyed_rows
    from keyed
    group by key_name, parts
    union all
    select unnest(['subscriber', 'subscriber_version', 'premise', 'plot', 'order', 'order_line']), 0, 0
)
select key_name, sum(all_rows)::bigint as row_count, sum(all_rows - keyed_rows)::bigint as null_key_rows,
    count(*) filter (where keyed_rows > 0) as distinct_keys, count(*) filter (where keyed_rows > 1) as duplicate_keys,
    row_count - null_key_rows - distinct_keys as surplus_rows, max(keyed_rows) as max_rows_per_key,
    null_key_rows = 0 and duplicate_keys = 0 as is_valid
from counted
group by key_name
