from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions import clock, keys, text, urls
from footfall.functions.agent_catalog import parse_user_agent
from footfall.functions.rules import violates_any, violated_rules
from footfall.functions.user_agents import browser_family, os_family
from footfall.session import create_small_dataframe
from tests.made_up import CHROME, IPHONE, DIMENSION_KEYS


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column function maps each input to its expected value."""

    def assert_mapping(column_fn, expected):
        input_df = create_small_dataframe(
            spark, [(value,) for value in expected], {"text": "string"}
        )
        assert (
            dict(input_df.select("text", column_fn(F.col("text"))).collect())
            == expected
        )

    return assert_mapping


def to_epoch_micros(*parts):
    return round(datetime(*parts, tzinfo=UTC).timestamp() * 1_000_000)


def test_parse_timestamp_accepts_only_supported_formats(check):
    invalid_values = [
        *(
            None,
            "",
            "now",
            "2020-06-04",
            "2020-06-04 12",
            "2020-6-4 12:21",
            " 2020-06-04 12:21",
        ),
        *(
            "2020-02-30 12:21",
            "2020-06-04 24:00",
            "2020-06-04 12:21:60",
            "0000-01-01 00:00",
        ),
        *("2020-06-04 12:21:27+02:00", "2020-06-04 12:21:27\n", "2020-06-04 12:21:27."),
    ]
    valid_cases = {
        "2020-06-04 12:21:27": to_epoch_micros(2020, 6, 4, 12, 21, 27),
        "2020-02-29T00:21Z": to_epoch_micros(2020, 2, 29, 0, 21),
        "2020-06-04 12:21:27.1234569999999": to_epoch_micros(
            2020, 6, 4, 12, 21, 27, 123_456
        ),
        "1500-06-04 12:21": to_epoch_micros(1500, 6, 4, 12, 21),
    }
    check(
        lambda col: F.unix_micros(clock.parse_timestamp(col)),
        dict.fromkeys(invalid_values) | valid_cases,
    )


def test_hour_key_drops_leading_zeros(check):
    check(
        lambda col: keys.hour_key(F.unix_seconds(clock.parse_timestamp(col))),
        {
            "2020-06-04 12:21:27": 1204062020,
            "2020-06-04 00:21:27": 4062020,
            "1969-12-31 23:59:59": 2331121969,
        },
    )


def test_dimension_keys_match_existing_warehouses(check):
    check(keys.member_key, DIMENSION_KEYS)


def test_integer_parsing(check):
    invalid_values = [
        None,
        "",
        " ",
        "+",
        "17.5",
        "1e3",
        "7\n",
        "\t7",
        "٧",
        "2147483648",
        "- 1",
    ]
    valid_cases = {" 007 ": 7, "+7": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    check(text.whole_number, dict.fromkeys(invalid_values) | valid_cases)


def test_ipv4_format_and_range_validation(check):
    check(
        lambda col: F.array(
            text.matches_ipv4_pattern(col), text.is_ipv4_out_of_range(col)
        ),
        {
            "255.099.0.1": [True, False],
            "999.1.1.1": [True, True],
            "1.1.1.256": [True, True],
            "1.1.1.1\n": [False, False],
            "300.1.1": [False, False],
            None: [False, False],
        },
    )


def test_url_host_extraction(check):
    check(
        lambda col: F.array(urls.last_label(urls.raw_host(col)), urls.clean_host(col)),
        {
            "https://Shop.FR:8080/x": ["FR:8080", "shop.fr"],
            "/relative/x": ["x", "x"],
            "https://": ["", None],
            "shop.fr/a": [None, None],
        },
    )


def test_browser_and_os_family_use_first_matching_rule(check):
    check(
        lambda col: F.array(browser_family(col), os_family(col)),
        {
            IPHONE: ["Mobile Safari", "iOS"],
            CHROME + " Edg/83": ["Edge", "Windows"],
            "(Linux; Android 9) Chrome/80 Mobile Safari/5": [
                "Chrome Mobile",
                "Android",
            ],
            "chrome/80 linux": ["Other", "Other"],
            None: ["Other", "Other"],
        },
    )


def test_full_catalog_classifies_apps_crawlers_and_televisions(check):
    web_view = "Mozilla/5.0 (iPhone; CPU iPhone OS 13_4) AppleWebKit/605 Mobile/15E148"
    android = (
        "Mozilla/5.0 (Linux; Android 9; {}) AppleWebKit/537 Chrome/80 {}Safari/537"
    )
    check(
        lambda col: F.concat_ws("|", *parse_user_agent(col).values()),
        {
            CHROME: "Chrome|Windows|computer",
            IPHONE: "Mobile Safari|iOS|phone",
            web_view: "Mobile Safari UI/WKWebView|iOS|phone",
            web_view + " [FBAN/FBIOS;FBAV/270]": "Facebook|iOS|phone",
            web_view + " Instagram 142.0": "Instagram|iOS|phone",
            web_view + " [NewApp/3;Scale/2]": "NewApp|iOS|phone",
            android.format(
                "Phone; wv", "Mobile "
            ): "Chrome Mobile WebView|Android|phone",
            android.format("CUBOT X19", "Mobile "): "Chrome Mobile|Android|phone",
            android.format("Slate", ""): "Chrome|Android|tablet",
            "Mozilla/5.0 (compatible; Googlebot/2.1)": "Googlebot|Other|crawler",
            "Mozilla/5.0 (compatible; Unheardofbot/1.0)": "Unheardofbot|Other|crawler",
            "Mozilla/5.0 (SMART-TV; Tizen 5) SamsungBrowser/2": "Samsung Internet|Tizen|television",
            "Mozilla/5.0 (PlayStation 4 7.02) Safari/605": "Safari|PlayStation|console",
            "curl/7.68.0": "curl|Other|other",
            "": "Other|Other|other",
            None: "Other|Other|other",
        },
    )


def test_null_condition_is_not_a_rule_violation(check):
    def build_rules(col):
        return {"long": F.length(col) > 1, "odd": F.length(col) % 2 == 1}

    check(
        lambda col: violated_rules(build_rules(col)),
        {"abc": ["long", "odd"], "": [], None: []},
    )
    check(
        lambda col: violates_any(build_rules(col)),
        {"abc": True, "": False, None: False},
    )
