"""Estimate run sizes, find related accounts and addresses, and predict values missing from a feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.functions import parse_id
from readdress.learning import regions, same_place
from readdress.operators import graph, similarity, sketches
from readdress.operators.feed import accepted_rows
from readdress.schema import ADDRESSES, CUSTOMERS, EXPORT, FEED, REVIEWS, SCOPE
from readdress.sources.scratch import materialize, new_scratch_path
from readdress.sources.tables import read_table, read_tables, write_table

_NUM_FOLDS = 5


def near_duplicate_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find addresses within edit distance 2 of an older address of the same customer."""
    return similarity.near_duplicate_addresses(read_table(spark, sf_dir, ADDRESSES))


def scope_closure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand the scope to include every customer who depends on its addresses."""
    return graph.scope_closure(*read_tables(spark, sf_dir, CUSTOMERS, ADDRESSES, SCOPE))


def linked_customer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each customer to a group of accounts linked by shared phone numbers."""
    return graph.linked_customer_groups(
        *read_tables(spark, sf_dir, CUSTOMERS, ADDRESSES)
    )


def approx_feed_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily buyer sketches and estimate daily and cumulative distinct buyers."""
    daily_sketches = sketches.daily_buyer_sketches(read_table(spark, sf_dir, FEED))
    return sketches.estimate_buyers_by_day(
        write_table(daily_sketches, new_scratch_path(spark, "buyer_sketches"))
    )


def approx_scope_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many feed buyers the export covers, and how many are in the earlier scope."""
    feed, export, scope = read_tables(spark, sf_dir, FEED, EXPORT, SCOPE)
    ids_by_source = {
        "export": export.select(parse_id("entity_id")),
        "scope": scope.select("entity_id"),
    }
    estimates = sketches.estimate_overlaps(
        feed.select(parse_id("buyer_id")), ids_by_source
    )
    return estimates.withColumnRenamed("ids", "feed_ids")


def approx_address_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distribution of addresses per customer, inside and outside the scope."""
    tables = read_tables(spark, sf_dir, CUSTOMERS, ADDRESSES, SCOPE)
    return sketches.address_count_quantiles(*tables)


def approx_heavy_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which buyers account for at least 0.5% of the feed rows."""
    return sketches.find_heavy_hitters(read_table(spark, sf_dir, FEED))


def approx_customer_prefilter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a Bloom filter of the feed's buyers and flag the customers that it might contain."""
    feed, customers = read_tables(spark, sf_dir, FEED, CUSTOMERS)
    bloom_filter = sketches.build_bloom_filter(feed.select(parse_id("buyer_id")))
    bloom_filter = write_table(bloom_filter, new_scratch_path(spark, "buyer_filter"))
    customer_ids = customers.select("entity_id")
    return sketches.might_contain(
        customer_ids, "entity_id", bloom_filter, "maybe_in_feed"
    )


def predict_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 80% of the labelled addresses and predict regions for all other addresses."""
    addresses = read_table(spark, sf_dir, ADDRESSES)
    output_dir = new_scratch_path(spark, "regions")
    return regions.train_and_predict_regions(
        addresses, _is_training_row("entity_id"), output_dir
    )


def learn_same_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an address matcher on the reviews of 80% of the feed rows and score the other reviews."""
    tables = read_tables(spark, sf_dir, REVIEWS, FEED, ADDRESSES)
    output_dir = new_scratch_path(spark, "same_place")
    return same_place.train_and_score_pairs(
        *tables, _is_training_row("src_order"), output_dir
    )


def predict_feed_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on all labelled addresses and predict a region for each address to be migrated."""
    feed, customers, addresses = read_tables(spark, sf_dir, FEED, CUSTOMERS, ADDRESSES)
    model = regions.train(addresses.filter(F.isnotnull("region_id")))
    incoming = accepted_rows(feed, customers).select(
        "customer_id", "src_order", "city", "postcode"
    )
    model, incoming = concurrently(
        spark,
        partial(write_table, model, new_scratch_path(spark, "regions")),
        partial(materialize, incoming),
    )
    return regions.predict(incoming, model, key="customer_id")


def find_known_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find addresses to be migrated that fuzzy-match one of the customer's existing addresses."""
    tables = read_tables(spark, sf_dir, REVIEWS, FEED, CUSTOMERS, ADDRESSES)
    reviews, feed, customers, addresses = tables
    labelled = reviews.filter(F.col("same_place").isin(0, 1))
    model = same_place.train(
        same_place.add_pair_features(labelled, feed, addresses, "review_id")
    )
    return same_place.match_existing_addresses(
        accepted_rows(feed, customers), addresses, model
    )


def _is_training_row(key: str) -> Column:
    """Hold out one fold by key, so that the train/test split is deterministic."""
    return F.pmod(key, F.lit(_NUM_FOLDS)) != 0
