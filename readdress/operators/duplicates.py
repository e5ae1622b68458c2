"""Detect and resolve duplicates among a customer's existing and incoming addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import differs, empty_if_missing, folded
from readdress.operators.counts import count_by_key
from readdress.operators.dedupe import first_per_key
from readdress.operators.skew import lookup_join
from readdress.schema import DEFAULT_ADDRESS_COLUMNS, LOCATION_COLUMNS
from readdress.sources.scratch import materialize

_OWNER_PLACE_KEY = ["parent_id", *LOCATION_COLUMNS]


def find_reusable_addresses(accepted: DataFrame, addresses: DataFrame) -> DataFrame:
    """Match accepted feed rows to the customer's oldest address with an identical location, if any.

    ``telephone`` is the incoming value. ``action`` is ``updated`` if it differs from the existing
    telephone and ``unchanged`` otherwise.
    """
    location_cols = [empty_if_missing(name).alias(name) for name in LOCATION_COLUMNS]
    incoming = accepted.select(
        F.col("customer_id").alias("parent_id"), *location_cols, "telephone"
    )
    existing = addresses.select(
        "entity_id", "parent_id", *location_cols, F.col("telephone").alias("held")
    )
    action = F.when(differs("held", "telephone"), "updated").otherwise("unchanged")
    matches = lookup_join(existing, incoming, _OWNER_PLACE_KEY).select(
        "parent_id", "entity_id", action.alias("action"), "telephone"
    )
    return first_per_key(matches, "parent_id", "entity_id")


def update_telephones(addresses: DataFrame, reused: DataFrame) -> DataFrame:
    """Apply the telephone updates from ``find_reusable_addresses`` to the address table."""
    updates = reused.filter(F.col("action") == "updated").select(
        "entity_id", F.col("telephone").alias("_telephone")
    )
    return (
        addresses.join(updates, "entity_id", "left")
        .withColumn("telephone", F.coalesce("_telephone", "telephone"))
        .select(addresses.columns)
    )


def find_duplicate_addresses(addresses: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the duplicate addresses to delete, with ``survivor_id`` and ``defaults_moved``.

    Duplicates share an owner and location, ignoring case and surrounding spaces. Addresses with an
    empty street are excluded. The surviving record is the owner's billing default, falling back to
    the shipping default and then the oldest address.
    """
    default_refs = customers.select(
        F.col("entity_id").alias("parent_id"),
        F.posexplode(F.array(*DEFAULT_ADDRESS_COLUMNS)).alias("claim", "entity_id"),
    ).filter(F.isnotnull("entity_id"))
    priorities = default_refs.groupBy("entity_id", "parent_id").agg(
        F.min("claim").alias("claim")
    )
    normalized_cols = (
        folded(empty_if_missing(name)).alias(name) for name in LOCATION_COLUMNS
    )
    locations = materialize(
        addresses.filter(F.isnotnull("parent_id"))
        .join(priorities, ["entity_id", "parent_id"], "left")
        .select("entity_id", "parent_id", "claim", *normalized_cols)
    ).filter(F.col("street") != "")

    default_ids = (
        F.min(F.when(F.col("claim") == rank, F.col("entity_id")))
        for rank in range(len(DEFAULT_ADDRESS_COLUMNS))
    )
    survivors = (
        locations.groupBy(_OWNER_PLACE_KEY)
        .agg(
            F.coalesce(*default_ids, F.min("entity_id")).alias("survivor_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(locations, survivors, _OWNER_PLACE_KEY)
        .filter(F.col("entity_id") != F.col("survivor_id"))
        .select("entity_id", "parent_id", "survivor_id")
        .join(
            count_by_key(default_refs, "entity_id", "defaults_moved"),
            "entity_id",
            "left",
        )
        .fillna({"defaults_moved": 0})
    )


def move_defaults(customers: DataFrame, removed: DataFrame) -> DataFrame:
    """Remap each default that references a removed duplicate to the surviving address."""
    updated = customers
    for default_col in DEFAULT_ADDRESS_COLUMNS:
        survivors = removed.select(F.col("entity_id").alias(default_col), "survivor_id")
        updated = (
            lookup_join(updated, survivors, default_col, "left", drawn_from=customers)
            .withColumn(default_col, F.coalesce("survivor_id", default_col))
            .select(customers.columns)
        )
    return updated
