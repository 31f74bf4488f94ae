select distinct * from (
    select 'LivesAt' as relationship, subscriber_key::varchar as from_key, premise_key as to_key
    from subscribers join premises on home_premise_key = premise_key
    union all
    select 'BilledAt', subscriber_key, premise_key from subscribers join premises on billing_premise_key = premise_key
    union all
    select 'HasParent', subscriber_key, parent_key
    from subscribers where parent_key in (select subscriber_key from subscribers)
    union all
    select 'PlacedBy', o_orderkey, c_custkey from orders join customer on o_custkey = c_custkey
    union all
    select 'CustomerIn', c_custkey, n_nationkey from customer join nation on c_nationkey = n_nationkey
    union all
    select 'SupplierIn', s_suppkey, n_nationkey from supplier join nation on s_nationkey = n_nationkey)
where from_key is not null
