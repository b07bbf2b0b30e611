import pytest

from footfall.analytics import paths, visits
from footfall.plans.inputs import Inputs
from footfall.plans.visits import jobs
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows_equal,
    to_sorted_tuples,
    run_reference_sql,
)
from tests.inspecting import get_executed_plan
from tests.made_up import START_EPOCH_SECONDS, documents, make_event

EVENT_TYPES = {
    "v": "view_product_detail",
    "a": "add_to_cart",
    "c": "checkout",
    "p": "purchase",
}


def test_session_ends_only_when_inactivity_exceeds_30_minutes(spark, data_of):
    events = [
        make_event(time_stamp=START_EPOCH_SECONDS + seconds)
        for seconds in (1, 1801, 3601, 5402, 5402)
    ]
    sessions_df = jobs.visit_sessions(spark, data_of(behavior_docs=documents(events)))
    assert_rows_equal(
        sessions_df.select("session_no", "start_ts", "end_ts", "events"),
        [
            (1, START_EPOCH_SECONDS + 1, START_EPOCH_SECONDS + 3601, 3),
            (2, START_EPOCH_SECONDS + 5402, START_EPOCH_SECONDS + 5402, 2),
        ],
    )


@pytest.mark.parametrize("seconds_apart", [0, 1_000])
def test_funnel_steps_count_only_in_order(spark, data_of, seconds_apart):
    depth_by_path = {
        "vacp": 4,
        "pcav": 1,
        "avcp": 1,
        "vcap": 2,
        "vapc": 3,
        "acvpcapcvp": 4,
        "acp": 0,
    }
    events = [
        make_event(
            device_id=path,
            store_id=path,
            collection=EVENT_TYPES[step],
            time_stamp=START_EPOCH_SECONDS + i * seconds_apart,
        )
        for path in depth_by_path
        for i, step in enumerate(path)
    ]
    funnel_df = jobs.purchase_funnel(spark, data_of(behavior_docs=documents(events)))
    assert_rows_equal(
        funnel_df.drop("conversion"),
        [
            (path, *(int(step <= depth) for step in range(5)))
            for path, depth in depth_by_path.items()
        ],
    )


@pytest.mark.usefixtures("small_skew_limits")
def test_funnel_uses_aqe_skew_join_for_cart_burst_within_one_second(spark):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS _id",
        "if(id % 3 = 0, 'flood', string(id % 50)) AS device_id",
        f"bigint({START_EPOCH_SECONDS}) - int(id = 0) AS time_stamp",
        "if(id = 0, 'view_product_detail', 'add_to_cart') AS collection",
        "'1' AS store_id",
    )
    funnel_df = visits.purchase_funnel(skewed_df)
    assert "skew=true" in get_executed_plan(funnel_df)
    assert_rows_equal(funnel_df, [("1", 51, 1, 1, 0, 0, 0.0)])


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("top", [3, 100])
def test_long_paths_are_built_in_full_for_top_n_candidates(
    spark, awkward_data, monkeypatch, top
):
    monkeypatch.setattr(paths, "PIECE_BITS", 1)
    reference_rows = to_sorted_tuples(run_reference_sql(awkward_data, "session_paths"))
    paths_df = paths.common_paths(
        Inputs(spark, awkward_data).documents, top, spelled_length=12
    )
    assert_rows_equal(paths_df, [row for row in reference_rows if row[1] <= top])


def test_attribution_window_is_exactly_one_week(spark, data_of):
    week_seconds = 7 * 86_400
    events = [
        make_event(utm_source=" Mail", utm_medium="FALSE"),
        make_event(
            time_stamp=START_EPOCH_SECONDS + week_seconds,
            collection="purchase",
            utm_source="false",
        ),
        make_event(
            time_stamp=START_EPOCH_SECONDS + week_seconds + 1, collection="purchase"
        ),
        make_event(
            time_stamp=START_EPOCH_SECONDS + week_seconds + 1,
            collection="purchase",
            utm_source="ads",
        ),
    ]
    assert_rows_equal(
        jobs.campaign_attribution(spark, data_of(behavior_docs=documents(events))),
        [
            ("000001", "000000", "mail", None, week_seconds),
            ("000002", None, None, None, None),
            ("000003", "000003", "ads", None, 0),
        ],
    )


def test_crawlers_are_detected_and_excluded_from_product_pairs(spark, data_of):
    def make_views(device, count, start=START_EPOCH_SECONDS, **overrides):
        return [
            make_event(
                device_id=device, product_id=str(n), time_stamp=start + n, **overrides
            )
            for n in range(count)
        ]

    events = [
        *make_views("fast", 20),
        *make_views("declared", 5, user_agent="ExampleBOT/1"),
        *make_views("two minutes", 20, start=START_EPOCH_SECONDS + 50),
        *make_views("quick", 19),
        *make_views("calm", 2),
    ]
    data_dir = data_of(behavior_docs=documents(events))
    assert_rows_equal(
        jobs.crawler_devices(spark, data_dir),
        [("fast", 20, 20, False, 20), ("declared", 5, 5, True, 5)],
    )
    assert_rows_equal(jobs.co_viewed_products(spark, data_dir), [("0", "1", 3, 1.0)])
    assert_rows_equal(jobs.similar_audiences(spark, data_dir), [("0", "1", 3, 1.0)])


@pytest.mark.parametrize("name", ["co_viewed_products", "similar_audiences"])
def test_product_pairs_are_exact_when_devices_view_entire_catalogue(
    spark, data_of, name
):
    heavy_user_events = [
        make_event(
            device_id=f"reader{device_no}",
            product_id=str(n),
            time_stamp=START_EPOCH_SECONDS + 10 * n,
        )
        for device_no in range(3)
        for n in range(100 * device_no, 400)
    ]
    light_user_events = [
        make_event(device_id=f"d{n // (2 + cohort)}-{cohort}", product_id=str(n))
        for cohort in range(4)
        for n in range(400)
        if n % 5 >= cohort
    ]
    data_dir = data_of(behavior_docs=documents(heavy_user_events + light_user_events))
    assert_matches_reference_sql(getattr(jobs, name)(spark, data_dir), data_dir, name)
