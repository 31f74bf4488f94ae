select subscriber_key as id, nickname as display_name, plan_code as plan, home_premise_key as home,
    joined_on::timestamp as joined, credit_limit::double as credit, line_count::bigint as line_total, paperless,
    updated_at as last_change
from subscribers
