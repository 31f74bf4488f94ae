with checked(relationship, value, is_matched) as (
    select 'LivesAt', home_premise_key, home_premise_key in (select premise_key from premises) from subscribers
    union all
    select 'BilledAt', billing_premise_key, billing_premise_key in (select premise_key from premises) from subscribers
    union all
    select 'HasParent', parent_key, parent_key in (select subscriber_key from subscribers) from subscribers
    union all
    select 'PlacedBy', o_custkey, o_custkey in (select c_custkey from customer) from orders
    union all
    select 'LineOf', l_orderkey, l_orderkey in (select o_orderkey from orders) from lineitem
    union all
    select 'LinePart', l_partkey, l_partkey in (select p_partkey from part) from lineitem
    union all
    select 'EventBy', user_id, user_id in (select c_custkey from customer) from events
)
select relationship, count(is_row) as source_rows, count(is_row) - count(value) as null_rows,
    count(value) - count(orphan) as matched_rows, count(orphan) as orphan_rows,
    count(distinct orphan) as orphan_values, min(orphan) as first_orphan
from (select *, if(is_matched, null, value) as orphan, true as is_row from checked)
right join unnest(['LivesAt', 'BilledAt', 'HasParent', 'PlacedBy', 'LineOf', 'LinePart', 'EventBy']) named(relationship)
    using (relationship)
group by all
