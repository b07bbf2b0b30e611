WITH touches AS (
    SELECT device_id, event_no, _id, time_stamp,
           nullif(nullif(lower(trim(utm_source, ' ')), ''), 'false') AS source,
           nullif(nullif(lower(trim(utm_medium, ' ')), ''), 'false') AS medium
    FROM session_events WHERE source IS NOT NULL
)
SELECT sale._id, touch._id AS touch_id, source AS utm_source, medium AS utm_medium,
       sale.time_stamp - touch.time_stamp AS seconds_since
FROM session_events sale
LEFT JOIN touches touch ON touch.device_id = sale.device_id AND touch.event_no <= sale.event_no
                       AND touch.time_stamp >= sale.time_stamp - 604800
WHERE sale.collection = 'purchase'
QUALIFY row_number() OVER (PARTITION BY sale._id ORDER BY touch.event_no DESC) = 1
