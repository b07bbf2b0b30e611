"""Tests for retracting views and restating them under new keys. User agents are synthetic."""

import pytest
from pyspark.sql import functions as F
from footfall.plans.loads.jobs import agent_family_restatement, warehouse_stream_load
from footfall.warehouse.corrections import MissingViewsError, Retraction
from footfall.warehouse.star import Warehouse
from tests.comparing import assert_rows_equal, to_sorted_tuples
from tests.made_up import CHROME, make_event

CRAWLER_EVENT = make_event(
    device_id="crawler", user_agent=f"{CHROME} Madeupbot/1.0", product_id="8"
)
IN_APP_EVENT = make_event(user_agent=f"{CHROME} [FBAN/FBIOS;FBAV/270]")


def sum_views_by(warehouse, column):
    facts_df = warehouse.fact_view.read().join(
        warehouse.dim_browser.read(), "browser_id"
    )
    return dict(facts_df.groupBy(column).agg(F.sum("total_view")).collect())


def test_retracting_uncounted_views_raises(spark, warehouse, topic_with):
    warehouse.start_from({("behavior", 0): 1})
    with pytest.raises(MissingViewsError):
        Retraction(warehouse).run(topic_with(CRAWLER_EVENT).read(spark))
    assert warehouse.fact_view.read().isEmpty()


def test_restatement_matches_fresh_load_with_full_catalog(spark, shop_data, folder):
    fresh_df = warehouse_stream_load(spark, shop_data, folder, catalog="full")
    with pytest.raises(ValueError, match="restate them"):
        Warehouse(spark, folder).choose_catalog("short")
    restated_df = agent_family_restatement(spark, shop_data)
    assert restated_df.filter("browser_name IS NULL OR os_name IS NULL").isEmpty()
    assert_rows_equal(
        restated_df.drop("browser_name", "os_name"), to_sorted_tuples(fresh_df)
    )
