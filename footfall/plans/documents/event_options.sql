SELECT _id, option_no::INTEGER AS option_no, product_id, option[option_no].option_label AS option_label,
       option[option_no].option_id AS option_id, option[option_no].value_label AS value_label,
       option[option_no].value_id AS value_id
FROM (
    SELECT *, unnest(CASE WHEN len(option) > 0 THEN range(1, len(option) + 1) ELSE [0] END) AS option_no
    FROM behavior_docs
)
