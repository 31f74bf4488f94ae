with ends(relationship, declared, value, is_source) as (
    select 'LivesAt', 'N:1', home_premise_key, true from subscribers
    union all select 'LivesAt', 'N:1', premise_key, false from premises
    union all select 'BilledAt', 'N:1', billing_premise_key, true from subscribers
    union all select 'BilledAt', 'N:1', premise_key, false from premises
    union all select 'PlacedBy', 'N:1', o_custkey, true from orders
    union all select 'PlacedBy', 'N:1', c_custkey, false from customer
    union all select 'Places', '1:N', c_custkey, true from customer
    union all select 'Places', '1:N', o_custkey, false from orders
    union all select 'LineOf', '1:1', l_orderkey, true from lineitem
    union all select 'LineOf', '1:1', o_orderkey, false from orders
    union all select 'LabelOf', '1:1', doc_id, true from labels
    union all select 'LabelOf', '1:1', doc_id, false from documents
), counted as (
    select relationship, declared, count(value) filter (where is_source) as sources,
        count(value) filter (where not is_source) as targets
    from ends
    group by relationship, declared, value
    union all
    select unnest(['LivesAt', 'BilledAt', 'PlacedBy', 'Places', 'LineOf', 'LabelOf']),
        unnest(['N:1', 'N:1', 'N:1', '1:N', '1:1', '1:1']), 0, 0
)
select relationship, declared, max(if(targets > 0, sources, 0)) as max_sources,
    max(if(sources > 0, targets, 0)) as max_targets,
    if(max_sources > 1, if(max_targets > 1, 'N:M', 'N:1'), if(max_targets > 1, '1:N', '1:1')) as observed,
    observed in (declared, '1:1') as conforms
from counted
group by relationship, declared
