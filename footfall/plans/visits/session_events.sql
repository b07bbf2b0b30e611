-- The tracked documents, numbered per device, with their session and their place in it.
WITH tracked AS (
    SELECT *, row_number() OVER in_order AS event_no,
           coalesce(time_stamp - lag(time_stamp) OVER in_order > 1800, true) AS opens,
           coalesce(lead(time_stamp) OVER in_order - time_stamp > 1800, true) AS closes
    FROM behavior_docs
    WHERE device_id <> '' AND time_stamp BETWEEN 946684800 AND 4102444799
    WINDOW in_order AS (PARTITION BY device_id ORDER BY time_stamp, _id)
)
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_no) AS session_no
FROM tracked
