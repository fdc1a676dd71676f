-- The cleaned technology rows after their whole feed.
FROM {{merge_techstack_changes}} WHERE status <> 'dropped'
