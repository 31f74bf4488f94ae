with held(table_name, column_name, value, permitted) as (
    select 'subscribers', 'plan_code', plan_code, ['BASIC', 'PLUS', 'FAMILY', 'PRO'] from subscribers
    union all select 'premises', 'premise_kind', premise_kind, ['house', 'flat', 'office', 'farm'] from premises
    union all select 'orders', 'o_orderstatus', o_orderstatus, ['F', 'O'] from orders
    union all select 'lineitem', 'l_returnflag', l_returnflag, ['A', 'N', 'R'] from lineitem
)
select table_name, column_name, value, count(*) as row_count,
    min(list_filter(permitted, lambda word: value ~ '^[ -~]*$' and lower(word) = lower(trim(value, ' ')))[1])
        as near_value
from held
where not list_contains(permitted, value)
group by all
