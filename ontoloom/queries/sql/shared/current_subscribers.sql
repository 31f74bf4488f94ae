select * from subscribers
where subscriber_key is not null
qualify row_number() over (partition by subscriber_key order by updated_at desc, change_id desc) = 1
