with digests as (
    select sha256(array_to_string(list_transform(
        [subscriber_key::varchar, nickname, plan_code, home_premise_key, billing_premise_key, parent_key::varchar],
        lambda value: coalesce('V' || value, 'N') || chr(0)), '')) as digest
    from subscribers
), buckets as (
    select digest[:3] as bucket, count(*) as row_count, sha256(string_agg(digest, '' order by digest)) as sha256
    from digests
    group by all
)
select * from buckets
union all
select 'all', coalesce(sum(row_count), 0)::bigint, sha256(coalesce(string_agg(sha256, '' order by bucket), ''))
from buckets
