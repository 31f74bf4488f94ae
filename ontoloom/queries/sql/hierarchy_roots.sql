with recursive reached as (
    select subscriber_key, if(parent_key is null, 'rooted', 'orphaned') as status, subscriber_key as root_key, 0 as depth
    from current_subscribers
    where parent_key is null or parent_key not in (select subscriber_key from current_subscribers)
    union all
    select child.subscriber_key, status, root_key, depth + 1
    from reached join current_subscribers child on child.parent_key = reached.subscriber_key
)
select subscriber_key, coalesce(status, 'cycle') as status, root_key, depth
from current_subscribers left join reached using (subscriber_key)
