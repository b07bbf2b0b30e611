WITH crawling AS (
    SELECT device_id FROM decode_events
    WHERE device_id <> '' AND time_stamp BETWEEN 946684800 AND 4102444799
    GROUP BY device_id, time_stamp // 60
    HAVING count(*) >= 20 OR bool_or(regexp_matches(user_agent, '[bB][oO][tT]/'))
), judged AS (
    SELECT counted.*,
           (_id IS NOT NULL
            AND row_number() OVER (PARTITION BY _id ORDER BY appended_at, topic, partition_no, record_offset) > 1)
           OR coalesce(device_id IN (SELECT device_id FROM crawling), false) AS taken_back
    FROM counted_views counted
    JOIN decode_events USING (topic, partition_no, record_offset)
    JOIN topic_records USING (topic, partition_no, record_offset)
)
SELECT id, product_id, territory_id, date_id, os_id, browser_id, current_url, referrer_url, store_id,
       count(*) FILTER (NOT taken_back) AS total_view, count(*) FILTER (taken_back) AS views_removed
FROM judged
GROUP BY ALL
HAVING views_removed > 0
