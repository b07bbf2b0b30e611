WITH stores AS (
    SELECT coalesce(territory.territory_id, -1) AS territory_id, store_id, country_name,
           sum(total_view)::BIGINT AS views
    FROM stored_facts fact
    LEFT JOIN dim_territory_load territory ON territory.territory_id = fact.territory_id
    GROUP BY 1, 2, 3
), countries AS (
    SELECT territory_id, sum(views)::BIGINT AS country_views,
           (rank() OVER (ORDER BY sum(views) DESC))::INTEGER AS country_rank
    FROM stores GROUP BY territory_id
)
SELECT stores.*, country_views,
       (rank() OVER (PARTITION BY territory_id ORDER BY views DESC))::INTEGER AS store_rank, country_rank
FROM stores JOIN countries USING (territory_id)
