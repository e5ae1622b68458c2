"""Transform a raw address feed into new address rows.

The feed is deduplicated to each buyer's first row by ``src_order``, even if a later row is more
complete. The new address takes its location from that row and its names from the customer. Its
telephone is the customer's, falling back to the feed row's. Values are never trimmed.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.errors import BadInput
from readdress.functions import all_of, null_if_missing, parse_id
from readdress.operators.dedupe import distinct_keys, first_per_key, last_per_key
from readdress.operators.keys import assign_ids, next_id
from readdress.operators.skew import lookup_join
from readdress.schema import (
    CONTACT_COLUMNS,
    DEFAULT_COUNTRY,
    FEED_COLUMNS,
    LOCATION_COLUMNS,
    REQUIRED_COLUMNS,
)

# Feed row outcomes, in order of precedence. A row gets the first one that applies.
BAD_KEY = "bad_key"
UNKNOWN_CUSTOMER = "unknown_customer"
DUPLICATE = "duplicate"
MISSING_REQUIRED = "missing_required"
ACCEPTED = "accepted"


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``BadInput`` listing any of ``columns`` that are missing from ``df``."""
    if missing := [name for name in columns if name not in df.columns]:
        raise BadInput(
            f"{dataset_name} lacks the columns {missing}; it has {df.columns}"
        )


def project_feed(
    feed: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``src_order`` and the five feed columns, renaming source columns via ``mapping``."""
    mapping = mapping or dict(zip(FEED_COLUMNS, FEED_COLUMNS))
    require_columns(feed, ["src_order", *mapping], "the feed")
    return feed.selectExpr(
        "src_order", *(f"`{old}` AS `{new}`" for old, new in mapping.items())
    )


def normalize_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace ``''`` and ``'NULL'`` with null in ``cols``."""
    return df.withColumns({name: null_if_missing(name) for name in cols})


def with_country(df: DataFrame, country_id: str = DEFAULT_COUNTRY) -> DataFrame:
    """Add a constant ``country_id`` column."""
    return df.withColumn("country_id", F.lit(country_id))


def with_customer_id(feed: DataFrame) -> DataFrame:
    """Add ``customer_id``: the buyer id as a number, or null if it cannot be parsed."""
    return feed.withColumn("customer_id", parse_id("buyer_id"))


def filter_valid_buyer_ids(feed: DataFrame) -> DataFrame:
    """Return the feed rows with a numeric buyer id, adding the parsed id as ``customer_id``."""
    return with_customer_id(feed).filter(F.isnotnull("customer_id"))


def clean_feed(feed: DataFrame, country_id: str = DEFAULT_COUNTRY) -> DataFrame:
    """Parse the customer id, normalize nulls and add the country, keeping every feed row."""
    value_cols = [*LOCATION_COLUMNS, "buyer_phone"]
    typed = with_customer_id(project_feed(feed)).select(
        "src_order", "customer_id", *value_cols
    )
    return with_country(normalize_nulls(typed, value_cols), country_id)


def build_customer_lookup(export: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Clean a raw export and deduplicate it to each customer's last row, even if incomplete."""
    require_columns(
        export, ["src_order", "entity_id", *CONTACT_COLUMNS], "the customer export"
    )
    valid_rows = export.withColumn("entity_id", parse_id("entity_id")).filter(
        F.isnotnull("entity_id")
    )
    return normalize_nulls(
        last_per_key(valid_rows, "entity_id", "src_order", *extra_aggs), CONTACT_COLUMNS
    )


def exported_customers(export: DataFrame) -> DataFrame:
    """Return each customer's last export record, with their record count as ``records``."""
    return build_customer_lookup(export, F.count("*").alias("records"))


def filter_invalid_export_ids(export: DataFrame) -> DataFrame:
    """Return the export records that are skipped because their id is not numeric."""
    return export.filter(parse_id("entity_id").isNull()).withColumn(
        "outcome", F.lit(BAD_KEY)
    )


def distinct_buyer_ids(feed: DataFrame) -> DataFrame:
    """Return the feed's distinct parsed buyer ids as ``entity_id``."""
    return distinct_keys(feed, parse_id("buyer_id"))


def lookup_customers(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the unmodified id, names and phone of customers whose ``entity_id`` is in ``keys``."""
    return customers.select("entity_id", *CONTACT_COLUMNS).join(
        keys, "entity_id", "left_semi"
    )


def enrich_feed(
    buyers: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add cleaned contact columns and a ``known`` flag. Expects one row per ``customer_id``."""
    contacts = customers.select(
        F.col("entity_id").alias("customer_id"),
        *CONTACT_COLUMNS,
        F.lit(True).alias("known"),
    )
    joined = buyers.join(normalize_nulls(contacts, CONTACT_COLUMNS), "customer_id", how)
    return joined.withColumn("known", F.isnotnull("known"))


def fallback_phone(df: DataFrame) -> DataFrame:
    """Add ``telephone``: the customer's phone or, if that is missing, the feed row's."""
    phones = (null_if_missing(name) for name in ("phone_number", "buyer_phone"))
    return df.withColumn("telephone", F.coalesce(*phones))


def is_complete(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that is true when all ``required`` columns are non-null."""
    return all_of(F.isnotnull(name) for name in required)


def classify_feed(
    feed: DataFrame, customers: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Add ``customer_id`` and ``outcome`` to each raw feed row, and names and phone if accepted."""
    require_columns(feed, ["src_order", *FEED_COLUMNS], "the feed")
    rows = with_customer_id(feed)
    buyers = rows.groupBy("customer_id").agg(F.min("src_order").alias("first_order"))
    known_buyers = enrich_feed(buyers, customers)
    joined = fallback_phone(
        lookup_join(rows, known_buyers, "customer_id", "left", spread_by="src_order")
    )
    outcome = (
        F.when(F.isnull("customer_id"), BAD_KEY)
        .when(F.isnull("known"), UNKNOWN_CUSTOMER)
        .when(F.col("src_order") != F.col("first_order"), DUPLICATE)
        .when(~is_complete(required), MISSING_REQUIRED)
        .otherwise(ACCEPTED)
    )
    is_accepted = F.col("outcome") == ACCEPTED
    return joined.withColumn("outcome", outcome).select(
        *rows.columns,
        "outcome",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in REQUIRED_COLUMNS),
    )


def split_rejects(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the result of ``classify_feed`` into cleaned accepted rows and raw rejected rows."""
    is_accepted = F.col("outcome") == ACCEPTED
    return (
        normalize_nulls(classified.filter(is_accepted), LOCATION_COLUMNS),
        classified.filter(~is_accepted).drop(*REQUIRED_COLUMNS),
    )


def found_customers(classified: DataFrame) -> DataFrame:
    """Return the distinct ids of the customers matched by a classified feed, migrated or not."""
    first_rows = classified.filter(F.col("outcome").isin(ACCEPTED, MISSING_REQUIRED))
    return first_rows.select(F.col("customer_id").alias("entity_id"))


def first_row_per_customer(
    feed: DataFrame, customers: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per known buyer and ``group_cols``, cleaned, with names and phone."""
    first_rows = first_per_key(
        with_customer_id(feed), ["customer_id", *group_cols], "src_order"
    )
    matched = fallback_phone(enrich_feed(first_rows, customers))
    return normalize_nulls(matched, LOCATION_COLUMNS).drop("known", "phone_number")


def accepted_rows(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the accepted feed rows. Cheaper than ``classify_feed`` if rejects are not needed."""
    return first_row_per_customer(project_feed(feed), customers).filter(is_complete())


def number_addresses(
    accepted: DataFrame,
    addresses: DataFrame,
    country_id: str = DEFAULT_COUNTRY,
    order: Sequence[str | Column] = ("src_order",),
    first_key: int | None = None,
    first_entry: int = 1,
) -> DataFrame:
    """Convert accepted rows to address rows, with sequential keys assigned by ``order``.

    Keys start at ``first_key``, which defaults to the table's maximum key plus 1. ``ledger_id``
    follows the same order, starting at ``first_entry``.
    """
    numbered = assign_ids(accepted, first_entry, *order, name="ledger_id")
    start = next_id(addresses).scalar() if first_key is None else first_key
    key = F.col("ledger_id") - first_entry + start
    keyed = numbered.withColumn("entity_id", key).withColumnRenamed(
        "customer_id", "parent_id"
    )
    return with_country(keyed, country_id)


def reserve_keys(feed: DataFrame, start: int | Column) -> DataFrame:
    """Reserve one key per buyer, known or not, from ``start`` in order of first appearance."""
    buyers = (
        filter_valid_buyer_ids(feed)
        .groupBy("customer_id")
        .agg(F.min("src_order").alias("src_order"), F.count("*").alias("feed_rows"))
    )
    return assign_ids(buyers, start, "src_order", name="reserved_key")


def drop_blocking_rows(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Drop rows that block an all-or-nothing migration: invalid ids and incomplete customers."""
    incomplete = first_row_per_customer(project_feed(feed), customers).filter(
        ~is_complete()
    )
    return lookup_join(
        filter_valid_buyer_ids(feed),
        incomplete.select("customer_id"),
        "customer_id",
        "left_anti",
        spread_by="src_order",
    ).select(feed.columns)
