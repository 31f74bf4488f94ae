with snapshots as (
    select *, updated_at < timestamp '2024-07-01 00:00:00' as is_old
    from subscribers
    where subscriber_key is not null
    qualify row_number() over (partition by subscriber_key, is_old order by updated_at desc, change_id desc) = 1
)
select subscriber_key,
    case when a.is_old is null then 'added' when b.is_old is null then 'removed' else 'changed' end as change,
    if(change = 'changed', concat_ws(',',
        if(a.nickname is distinct from b.nickname, 'nickname', null),
        if(a.plan_code is distinct from b.plan_code, 'plan_code', null),
        if(a.home_premise_key is distinct from b.home_premise_key, 'home_premise_key', null),
        if(a.billing_premise_key is distinct from b.billing_premise_key, 'billing_premise_key', null),
        if(a.parent_key is distinct from b.parent_key, 'parent_key', null),
        if(a.joined_on is distinct from b.joined_on, 'joined_on', null),
        if(a.credit_limit is distinct from b.credit_limit, 'credit_limit', null),
        if(a.line_count is distinct from b.line_count, 'line_count', null),
        if(a.paperless is distinct from b.paperless, 'paperless', null)), null) as changed_columns
from (select * from snapshots where is_old) a
full join (select * from snapshots where not is_old) b using (subscriber_key)
where changed_columns is distinct from ''
