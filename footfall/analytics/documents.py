"""Data profiling and quality checks for the document collection.

Expensive operations, such as user agent classification, run after aggregation so they are
evaluated once per distinct value rather than once per document.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import clock, text, urls
from footfall.functions.agent_catalog import parse_user_agent
from footfall.functions.keys import member_key
from footfall.functions.user_agents import browser_family, os_family
from footfall.operators.decode import decode
from footfall.operators.enrich import extract_territory_code, with_territory
from footfall.operators.joins import with_group_aggregates
from footfall.operators.ordered import with_row_number
from footfall.operators.sessions import CART, SELECT, is_event_type
from footfall.schema import DOCUMENT_FIELDS, MAX_URL_LENGTH

CLOCK_STEP_MINUTES = 15


def classify_user_agents(documents: DataFrame) -> DataFrame:
    """Classify each distinct user agent into the warehouse's browser and OS families."""
    user_agent = F.col("user_agent")
    return _count_events(documents, "user_agent").select(
        user_agent,
        browser_family(user_agent).alias("browser_name"),
        os_family(user_agent).alias("os_name"),
        "events",
    )


def build_agent_catalog(documents: DataFrame) -> DataFrame:
    """Parse each distinct user agent into browser, OS and device type using the extended rules."""
    parsed_cols = parse_user_agent(F.col("user_agent"))
    agents = _count_events(documents, "user_agent").withColumns(parsed_cols)
    return agents.select("user_agent", *parsed_cols, "events")


def map_host_territories(documents: DataFrame, territories: DataFrame) -> DataFrame:
    """Map each page host to a territory by its raw code (as the load does) and normalized code."""
    hosts = documents.select(urls.raw_host(F.col("current_url")).alias("host"))
    return (
        _count_events(hosts, "host")
        .withColumn("raw_code", urls.last_label(F.col("host")))
        .withColumn("clean_code", urls.normalize_host(F.col("raw_code")))
        .transform(with_territory, territories, F.col("raw_code"))
        .transform(
            with_territory, territories, F.col("clean_code"), "clean_territory_id"
        )
        .select(
            "host",
            "raw_code",
            "clean_code",
            "territory_id",
            "clean_territory_id",
            "events",
        )
    )


def audit_dimension_keys(documents: DataFrame) -> DataFrame:
    """Compute the key of each observed territory code, browser and OS, and flag collisions."""
    families = (
        classify_user_agents(documents)
        .select(F.col("browser_name").alias("browser"), F.col("os_name").alias("os"))
        .unpivot([], ["browser", "os"], "dimension", "member")
    )
    codes = documents.select(
        F.lit("territory").alias("dimension"), extract_territory_code().alias("member")
    )
    key_window = Window.partitionBy("dimension", "member_key")
    return (
        families.union(codes.dropna())
        .distinct()
        .withColumn("member_key", member_key(F.col("member")))
        .withColumn("collides", F.count("*").over(key_window) > 1)
    )


def explode_options(documents: DataFrame) -> DataFrame:
    """Explode product options into rows numbered from 1; documents without options get number 0."""
    options = documents.select("_id", "product_id", F.posexplode_outer("option"))
    return options.select(
        "_id", F.zeroifnull(F.col("pos") + 1).alias("option_no"), "product_id", "col.*"
    )


def option_popularity(documents: DataFrame) -> DataFrame:
    """Count selection and add-to-cart events for each product option value."""
    label_cols = ("option_label", "value_label")
    normalized_options = F.transform(
        "option",
        lambda option: F.struct(
            *(text.normalize_text(option[name]).alias(name) for name in label_cols)
        ),
    )
    counts = (
        documents.filter(
            F.col("collection").isin(SELECT, CART) & F.col("product_id").isNotNull()
        )
        .select(
            "product_id", "collection", F.inline(F.array_distinct(normalized_options))
        )
        .dropna(subset=label_cols)
        .groupBy("product_id", *label_cols)
        .agg(
            F.count_if(is_event_type(SELECT)).alias("selections"),
            F.count_if(is_event_type(CART)).alias("carts"),
        )
    )
    event_count = F.col("selections") + F.col("carts")
    return with_group_aggregates(
        counts, ["product_id", "option_label"], total=F.sum(event_count)
    ).select(*counts.columns, (event_count / F.col("total")).alias("share"))


def count_invalid_addresses(documents: DataFrame) -> DataFrame:
    """Count documents per store that would fail email or strict IPv4 validation."""
    email, ip = F.col("email_address"), F.col("ip")
    return documents.groupBy("store_id").agg(
        F.count("*").alias("documents"),
        F.count_if(text.is_non_empty(email)).alias("mail_given"),
        F.count_if(text.is_non_empty(email) & ~text.matches_email_pattern(email)).alias(
            "mail_bad"
        ),
        F.count_if(~text.matches_ipv4_pattern(ip)).alias("ip_bad_shape"),
        F.count_if(text.is_ipv4_out_of_range(ip)).alias("ip_out_of_range"),
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile missing values, exact cardinality and lengths of all string columns in one pass."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    length = F.length("value")
    conditions = {
        "null_values": length.isNull(),
        "empty_values": length == 0,
        "over_255": length > MAX_URL_LENGTH,
    }
    values = df.select(F.posexplode(F.array(*string_cols)).alias("place", "value"))
    column_indices = df.sparkSession.range(0, len(string_cols), numPartitions=1).toDF(
        "place"
    )
    return (
        values.groupBy("place", "value")
        .count()
        .unionByName(column_indices, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.count("value").alias("distinct_values"),
            F.max(length).alias("max_length"),
            *(
                F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .select(
            F.get(F.lit(string_cols), F.col("place").cast("int")).alias("column_name"),
            "null_values",
            "empty_values",
            "distinct_values",
            "max_length",
            "over_255",
        )
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on all fields except ``_id``, keeping the lowest ID and a ``copies`` count."""
    content_cols = [name for name in DOCUMENT_FIELDS if name != "_id"]
    return (
        documents.groupBy(*content_cols)
        .agg(F.min("_id").alias("_id"), F.count("*").alias("copies"))
        .select(*DOCUMENT_FIELDS, "copies")
    )


def estimate_clock_offsets(documents: DataFrame) -> DataFrame:
    """Return each store's most common client-server clock offset and how many events match it."""
    server_time = F.col("time_stamp")
    offset = F.col("offset")
    event_count = F.col("count")
    local_time = F.unix_seconds(clock.parse_timestamp_strict(F.col("local_time")))
    step_seconds = CLOCK_STEP_MINUTES * clock.MINUTE
    offset_steps = clock.period_index(
        local_time - server_time + step_seconds // 2, step_seconds
    )
    # Let count() skip unparseable timestamps; a filter would parse each timestamp twice.
    counts = (
        documents.filter(clock.is_plausible_epoch(server_time))
        .select("store_id", (offset_steps * CLOCK_STEP_MINUTES).alias("offset"))
        .groupBy("store_id", offset)
        .agg(F.count(offset).alias("count"))
        .filter(event_count > 0)
    )
    skew_seconds = F.abs(offset - F.col("usual")) * clock.MINUTE
    return (
        with_group_aggregates(
            counts, ["store_id"], usual=F.min(F.struct(-event_count, offset))["offset"]
        )
        .groupBy("store_id")
        .agg(
            F.sum(event_count).alias("events"),
            F.min("usual").alias("offset_minutes"),
            F.sum(F.when(skew_seconds == 0, event_count)).alias("agreeing"),
            F.zeroifnull(F.sum(F.when(skew_seconds >= clock.DAY, event_count))).alias(
                "far_off"
            ),
        )
    )


def key_ranges(documents: DataFrame, page_size: int = 1_000) -> DataFrame:
    """Return the first and last ID of each page of ``page_size`` documents, in ID order."""
    numbered = with_row_number(documents.select("_id"), "row_no", ["_id"])
    return numbered.groupBy(
        F.floor((F.col("row_no") - 1) / page_size).alias("page_no")
    ).agg(
        F.min("_id").alias("first_id"),
        F.max("_id").alias("last_id"),
        F.count("*").alias("documents"),
    )


def reconcile(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Return the message count, version count and status for each ID in the collection or topic.

    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    payload_hashes = (
        decode(records, ["_id"])
        .filter(F.col("_id").isNotNull())
        .select("_id", F.unhex(F.sha2("payload", 256)).alias("version"))
    )
    message_count = F.count("version")
    status = (
        F.when(F.count("*") == message_count, "topic_only")
        .when(message_count == 0, "missing")
        .when(message_count == 1, "once")
        .otherwise("repeated")
    )
    return (
        payload_hashes.unionByName(documents.select("_id"), allowMissingColumns=True)
        .groupBy("_id")
        .agg(
            message_count.alias("messages"),
            F.count_distinct("version").alias("versions"),
            status.alias("status"),
        )
    )


def _count_events(df: DataFrame, group_col: str) -> DataFrame:
    return df.groupBy(group_col).agg(F.count("*").alias("events"))
