"""Streaming jobs that process incoming feed and export rows without modifying the shop's tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.functions import any_of, null_if_missing, parse_id
from readdress.operators.dedupe import first_per_key, last_per_key
from readdress.operators.feed import (
    BAD_KEY,
    UNKNOWN_CUSTOMER,
    clean_feed,
    build_customer_lookup,
    distinct_buyer_ids,
    lookup_customers,
    with_customer_id,
)
from readdress.operators.membership import add_membership_flag
from readdress.operators.membership import KeyPushdownFilter
from readdress.schema import LOCATION_COLUMNS
from readdress.streaming.batches import StreamJob


class CustomerExtract(StreamJob):
    """Append each customer to ``exported`` once, the first time they appear in the feed."""

    def __init__(self, spark: SparkSession, base_path: str, customers: DataFrame):
        super().__init__(spark, base_path)
        self._customers = customers
        self.exported = self._table("exported", "entity_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        buyer_ids_df = distinct_buyer_ids(batch_df)
        key_filter = KeyPushdownFilter(buyer_ids_df, "entity_id")
        new_ids_df = self.exported.unseen(batch_id, buyer_ids_df, key_filter)
        self.exported.append(
            batch_id, lookup_customers(key_filter(self._customers), new_ids_df)
        )


class FeedQuarantine(StreamJob):
    """Route each raw feed row to ``passed``, or to ``quarantined`` with a ``reason``."""

    def __init__(self, spark: SparkSession, base_path: str, customers: DataFrame):
        super().__init__(spark, base_path)
        self._customer_ids = customers.select("entity_id")
        self.passed = self._table("passed", "src_order")
        self.quarantined = self._table("quarantined", "src_order")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        df = with_customer_id(batch_df)
        known_ids_df = KeyPushdownFilter(df, "customer_id")(self._customer_ids)
        df = add_membership_flag(
            df, "customer_id", known_ids_df, "known", spread_by="src_order"
        )
        reason = F.when(F.isnull("customer_id"), BAD_KEY).otherwise(UNKNOWN_CUSTOMER)
        valid_df = df.filter("known").select(batch_df.columns)
        quarantined_df = df.filter("NOT known").select(
            *batch_df.columns, reason.alias("reason")
        )
        concurrently(
            self.spark,
            partial(self.passed.append, batch_id, valid_df),
            partial(self.quarantined.append, batch_id, quarantined_df),
        )


class FirstFeedRows(StreamJob):
    """Maintain each buyer's first row by ``src_order``, and their row count, in ``first_rows``.

    Each batch writes only its own first rows and partial counts, which the table merges. This
    requires no executor state, regardless of the number of buyers.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.first_rows = self._table("first_rows", "customer_id", reduce=self._merged)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = (
            clean_feed(batch_df).drop("country_id").filter(F.isnotnull("customer_id"))
        )
        self.first_rows.append(
            batch_id, self._merged(valid_df.withColumn("feed_rows", F.lit(1)))
        )

    @staticmethod
    def _merged(df: DataFrame) -> DataFrame:
        first_rows_df = first_per_key(
            df, "customer_id", "src_order", F.sum("feed_rows").alias("total")
        )
        return first_rows_df.drop("feed_rows").withColumnRenamed("total", "feed_rows")


class HourlyQuality(StreamJob):
    """Maintain feed row counts and data quality metrics per submission hour in ``hours``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        keep_latest = partial(last_per_key, key="hour_start", order="feed_rows")
        self.hours = self._table("hours", "hour_start", reduce=keep_latest)

    def transform(self, feed: DataFrame) -> DataFrame:
        null_checks = (null_if_missing(column).isNull() for column in LOCATION_COLUMNS)
        metrics = {
            "feed_rows": F.count("*"),
            "bad_keys": F.count_if(parse_id("buyer_id").isNull()),
            "no_phone": F.count_if(null_if_missing("buyer_phone").isNull()),
            "incomplete": F.count_if(any_of(null_checks)),
        }
        return (
            feed.groupBy(F.window("submitted_at", "1 hour"))
            .agg(*(expr.alias(name) for name, expr in metrics.items()))
            .select(F.col("window.start").alias("hour_start"), *metrics)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.append(batch_id, batch_df)


class ExportUpsert(StreamJob):
    """Upsert export rows into ``lookup``, keeping each customer's latest row by ``src_order``."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        keep_latest = partial(last_per_key, key="entity_id", order="src_order")
        self.lookup = self._table("lookup", "entity_id", reduce=keep_latest)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lookup.append(batch_id, build_customer_lookup(batch_df))
