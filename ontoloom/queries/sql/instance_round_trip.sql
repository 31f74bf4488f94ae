select subscriber_key, nickname, joined_on::timestamp as joined_on, credit_limit::double as credit_limit,
    line_count::bigint as line_count, paperless,
    if(home_premise_key in (select premise_key from premises), home_premise_key, null) as home_premise_key,
    if(parent_key in (select subscriber_key from subscribers), parent_key, null) as parent_key
from current_subscribers
