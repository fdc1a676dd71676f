SELECT timezone('UTC', date_trunc('hour', timezone('UTC', changed_at))) AS hour_start, op, count(*) AS change_count,
    count(*) FILTER (delay > 600000000) AS late_count, floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM (
    SELECT DISTINCT change_id, op, changed_at, epoch_us(published_at) - epoch_us(changed_at) AS delay
    FROM contact_changes
)
GROUP BY ALL
