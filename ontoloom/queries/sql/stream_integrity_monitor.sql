select updated_at::date::timestamp as day_start, count(*) as changes, count(*) - count(subscriber_key) as null_keys,
    count(home_premise_key) - count(premise_key) as orphan_homes,
    count(*) filter (where plan_code not in ('BASIC', 'PLUS', 'FAMILY', 'PRO')) as bad_plans
from (select distinct on (change_id) * from subscribers)
left join (select distinct premise_key from premises) on home_premise_key = premise_key
group by all
