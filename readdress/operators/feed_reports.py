"""Read-only reports on feed data quality and the expected impact of a migration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import (
    any_of,
    ascii_digits,
    changed_columns,
    differs,
    empty_if_missing,
    folded,
    null_if_missing,
    total,
)
from readdress.operators.dedupe import first_per_key
from readdress.operators.feed import (
    accepted_rows,
    clean_feed,
    build_customer_lookup,
    enrich_feed,
    fallback_phone,
    is_complete,
    normalize_nulls,
    filter_valid_buyer_ids,
    with_customer_id,
)
from readdress.operators.skew import lookup_join
from readdress.schema import (
    CONTACT_COLUMNS,
    FEED_COLUMNS,
    MIN_PHONE_DIGITS,
    NULL_TOKEN,
    LOCATION_COLUMNS,
)
from readdress.sources.scratch import materialize


def feed_summary(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row of counts that reconciles raw feed rows with migrated customers."""
    phones = with_customer_id(feed).select("customer_id", "src_order", "buyer_phone")
    buyers = first_per_key(
        phones, "customer_id", "src_order", F.count("*").alias("rows")
    )
    has_valid_id = F.isnotnull("customer_id")
    is_known = F.col("known")
    is_migrated = is_known & is_complete()
    return fallback_phone(enrich_feed(buyers, customers, "left")).agg(
        total("rows").alias("feed_rows"),
        total("rows", ~has_valid_id).alias("bad_key_rows"),
        total("rows", has_valid_id & ~is_known).alias("unknown_rows"),
        total(F.col("rows") - 1, is_known).alias("duplicate_rows"),
        F.count_if(has_valid_id).alias("distinct_buyers"),
        F.count_if(is_known).alias("found"),
        F.count_if(is_migrated).alias("migrated"),
        F.count_if(is_known & ~is_migrated).alias("rejected"),
        F.count_if(is_migrated & F.isnull("phone_number")).alias("used_feed_phone"),
    )


def migration_preview(
    feed: DataFrame, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Compare the current and new billing address of each customer about to be migrated."""
    cleaned_location = F.struct(
        *(null_if_missing(col).alias(col) for col in LOCATION_COLUMNS)
    )
    incoming = accepted_rows(feed, customers).select(
        "customer_id", F.struct(*LOCATION_COLUMNS).alias("new")
    )
    billing = customers.select(
        F.col("entity_id").alias("customer_id"), "default_billing"
    )
    current = addresses.select(
        F.col("entity_id").alias("default_billing"), cleaned_location.alias("old")
    )
    joined = lookup_join(
        incoming.join(billing, "customer_id"),
        current,
        "default_billing",
        "left",
        spread_by="customer_id",
        drawn_from=customers,
    )
    effect = (
        F.when(F.isnull("old"), "no_current")
        .when(differs("old", "new"), "changed")
        .otherwise("same")
    )
    loses_value = any_of(
        F.isnotnull(f"old.{col}") & F.isnull(f"new.{col}") for col in LOCATION_COLUMNS
    )
    return joined.select(
        "customer_id",
        *(
            F.col(f"{side}.{col}").alias(f"{side}_{col}")
            for side in ("old", "new")
            for col in LOCATION_COLUMNS
        ),
        effect.alias("effect"),
        loses_value.alias("loses_value"),
    )


def feed_profile(feed: DataFrame) -> DataFrame:
    """Profile each text column for null tokens, padding and characters that break a load."""
    unpivoted = feed.unpivot([], list(FEED_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Add a zero-count row per column so that every column appears even if the feed is empty.
    placeholders = feed.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(FEED_COLUMNS))), F.lit(None), F.lit(0)
    )
    value = F.col("value")
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            total("count", value.isNull()).alias("null_values"),
            total("count", value == "").alias("empties"),
            total("count", value == NULL_TOKEN).alias("null_tokens"),
            total("count", value.rlike(r"\A[ \t]|[ \t]\z")).alias("padded"),
            total("count", value.rlike(r'["\\\r\n]')).alias("unsafe"),
            F.count(null_if_missing(value)).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def feed_conflicts(feed: DataFrame) -> DataFrame:
    """Find buyers with conflicting addresses, for whom keeping only the first row loses data."""
    normalized_location = (
        folded(empty_if_missing(col)).alias(col) for col in LOCATION_COLUMNS
    )
    variants = materialize(
        filter_valid_buyer_ids(feed)
        .groupBy("customer_id", *normalized_location)
        .agg(F.count("*").alias("rows"), F.min("src_order").alias("first_seen"))
        .drop(*LOCATION_COLUMNS)
    )
    buyers = (
        variants.groupBy("customer_id")
        .agg(
            F.sum("rows").alias("feed_rows"),
            F.count("*").alias("addresses"),
            F.min("first_seen").alias("first_src_order"),
        )
        .filter(F.col("addresses") > 1)
    )
    is_first = F.col("first_seen") == F.col("first_src_order")
    return (
        lookup_join(variants, buyers, "customer_id", spread_by="first_seen")
        .groupBy(buyers.columns)
        .agg(
            total("rows", is_first).alias("agreeing_rows"),
            F.min(F.when(~is_first, F.col("first_seen"))).alias("first_conflict"),
        )
    )


def recoverable_rejects(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the first row with a phone for each customer rejected only for a missing phone."""
    row = F.struct("src_order", *LOCATION_COLUMNS, "buyer_phone")
    order_if_phone = F.when(F.isnotnull("buyer_phone"), F.col("src_order"))
    retry_candidates = (
        clean_feed(feed)
        .groupBy("customer_id")
        .agg(
            F.min("src_order").alias("rejected_src_order"),
            F.min_by(row, order_if_phone).alias("retry"),
        )
        .filter(F.col("retry.src_order") > F.col("rejected_src_order"))
    )
    return (
        enrich_feed(retry_candidates, customers)
        .filter(is_complete(["firstname", "lastname"]) & F.isnull("phone_number"))
        .select("customer_id", "rejected_src_order", "retry.*")
    )


def missed_by_text_match(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Find customers who would be skipped or get a different row if ids were joined as strings."""
    is_canonical_id = F.col("buyer_id") == F.col("customer_id").cast("string")
    first_matches = (
        with_customer_id(feed)
        .groupBy(F.col("customer_id").alias("entity_id"))
        .agg(
            F.min("src_order").alias("numeric_first"),
            F.min(F.when(is_canonical_id, F.col("src_order"))).alias("text_first"),
            F.min_by("buyer_id", "src_order").alias("raw_buyer_id"),
        )
    )
    effect = F.when(F.isnull("text_first"), "skipped").otherwise("other_row")
    return (
        first_matches.filter(differs("numeric_first", "text_first"))
        .join(customers.select("entity_id"), "entity_id")
        .withColumn("effect", effect)
    )


def match_unknown_buyers(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Match rows with an invalid or unknown buyer id to customers by phone number.

    Each row gets its number of ``candidates``, and a ``customer_id`` if there is exactly one.
    """
    customer_ids = customers.select(F.col("entity_id").alias("customer_id"))
    rows = with_customer_id(feed).select(
        "src_order", "buyer_id", "buyer_phone", "customer_id"
    )
    phone = ascii_digits("buyer_phone").alias("phone")
    unknown = lookup_join(
        rows, customer_ids, "customer_id", "left_anti", spread_by="src_order"
    ).select("src_order", "buyer_id", phone)
    phone_lookup = (
        customers.groupBy(ascii_digits("phone_number").alias("phone"))
        .agg(F.count("*").alias("candidates"), F.min("entity_id").alias("holder"))
        .filter(F.length("phone") >= MIN_PHONE_DIGITS)
    )
    joined = lookup_join(
        unknown,
        phone_lookup,
        "phone",
        "left",
        spread_by="src_order",
        drawn_from=feed.select(phone),
    )
    return joined.select(
        "src_order",
        "buyer_id",
        F.zeroifnull("candidates").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("holder")).alias("customer_id"),
    )


def stale_export_rows(export: DataFrame, customers: DataFrame) -> DataFrame:
    """Find exported customers who no longer exist or whose names or phone have since changed."""
    contact = F.struct(*CONTACT_COLUMNS)
    exported = build_customer_lookup(export).select(
        "entity_id", "src_order", contact.alias("exported")
    )
    live = normalize_nulls(customers, CONTACT_COLUMNS).select(
        "entity_id", contact.alias("live")
    )
    customer_exists = F.isnotnull("live")
    return (
        exported.join(live, "entity_id", "left")
        .filter(differs("exported", "live"))
        .select(
            "entity_id",
            "src_order",
            F.when(customer_exists, "stale").otherwise("gone").alias("status"),
            F.when(
                customer_exists, changed_columns("exported", "live", CONTACT_COLUMNS)
            ).alias("changed_columns"),
        )
    )
