WITH choices AS (
    SELECT DISTINCT _id, collection, product_id, lower(trim(choice.option_label, ' ')) AS option_label,
           lower(trim(choice.value_label, ' ')) AS value_label
    FROM (SELECT *, unnest(option) AS choice FROM behavior_docs)
    WHERE collection IN ('select_product_option', 'add_to_cart') AND product_id IS NOT NULL
)
SELECT product_id, option_label, value_label,
       count(*) FILTER (collection = 'select_product_option') AS selections,
       count(*) FILTER (collection = 'add_to_cart') AS carts,
       count(*) / sum(count(*)) OVER (PARTITION BY product_id, option_label) AS share
FROM choices
WHERE option_label <> '' AND value_label <> ''
GROUP BY product_id, option_label, value_label
