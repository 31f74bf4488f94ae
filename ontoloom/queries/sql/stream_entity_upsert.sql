select subscriber_key, change_id, nickname, plan_code, home_premise_key, credit_limit::double as credit_limit,
    line_count::bigint as line_count, updated_at
from current_subscribers
