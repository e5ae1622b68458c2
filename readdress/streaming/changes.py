"""Streaming jobs for address migration, purging and ledger confirmation.

Rewriting a large table for every micro-batch would cost more than processing the batch. These jobs
write only each batch's delta and apply the deltas to the shop's base tables on read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.operators import changes
from readdress.operators.counts import count_by_key, with_address_count
from readdress.operators.feed import (
    distinct_buyer_ids,
    first_row_per_customer,
    is_complete,
    number_addresses,
    project_feed,
)
from readdress.operators.keys import next_id
from readdress.operators.membership import KeyPushdownFilter
from readdress.operators.skew import lookup_join
from readdress.schema import DEFAULT_COUNTRY, SUPPLIED_COLUMNS
from readdress.sources.scratch import materialize
from readdress.streaming.batches import StreamJob


class ContinuousMigration(StreamJob):
    """Migrate each customer once, using the first feed row that arrives for them.

    Rows should arrive in ``src_order``. ``buyers`` tracks every customer already processed, so a
    later row neither adds a second address nor replaces an incomplete first row. The job must be
    the only source of new address keys while it runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        customers: DataFrame,
        addresses: DataFrame,
        country_id: str = DEFAULT_COUNTRY,
    ):
        super().__init__(spark, base_path)
        self._customers = customers
        self._addresses = addresses
        self._country_id = country_id
        self._counters = self._state("counters")
        self.buyers = self._table("buyers", "customer_id")
        self.new_addresses = self._table("new_addresses", "entity_id")
        self.ledger = self._table("ledger", "id")
        self.new_defaults = self._table("new_defaults", "entity_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        key_filter = KeyPushdownFilter(distinct_buyer_ids(batch_df), "entity_id")
        first_rows_df = first_row_per_customer(
            project_feed(batch_df), key_filter(self._customers)
        )
        new_buyers_df = materialize(
            self.buyers.unseen(batch_id, first_rows_df, key_filter)
        )
        if batch_id:
            next_key, next_entry = self._counters.batch(batch_id - 1).first()
        else:
            next_key = next_id(self._addresses).first().next_id
            next_entry = 1
        valid_df = new_buyers_df.filter(is_complete())
        inserts_df = number_addresses(
            valid_df,
            self._addresses,
            self._country_id,
            first_key=next_key,
            first_entry=next_entry,
        )
        inserts_df = self.new_addresses.append(
            batch_id,
            inserts_df.select("entity_id", *SUPPLIED_COLUMNS, "src_order", "ledger_id"),
        )
        counters_df = inserts_df.agg(
            F.count("*") + next_key, F.count("*") + next_entry
        ).toDF("next_key", "next_entry")
        concurrently(
            self.spark,
            partial(self._counters.write, batch_id, 1, counters_df),
            partial(self.buyers.append, batch_id, new_buyers_df.select("customer_id")),
            partial(self.ledger.append, batch_id, changes.build_ledger(inserts_df)),
            partial(
                self.new_defaults.append, batch_id, changes.build_defaults(inserts_df)
            ),
        )

    def addresses(self) -> DataFrame:
        """Return the address table with all committed inserts applied."""
        return changes.insert_addresses(self._addresses, self.new_addresses.read())

    def customers(self) -> DataFrame:
        """Return the customer table with all committed default address updates applied."""
        return changes.set_defaults(self._customers, self.new_defaults.read())


class PurgeRequests(StreamJob):
    """Purge each requested customer's addresses, except their own default billing address.

    An address counts as deleted once it is in ``saved``, so none is deleted without a full backup.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        customers: DataFrame,
        addresses: DataFrame,
    ):
        super().__init__(spark, base_path)
        self._customers = customers
        self._addresses = addresses
        self.requests = self._table("requests", "entity_id", reduce=_sum_request_counts)
        self.saved = self._table("saved", "entity_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = count_by_key(
            batch_df.filter(F.isnotnull("entity_id")), "entity_id", "requests"
        )
        requests_df = self.requests.append(batch_id, counts_df)
        key_filter = KeyPushdownFilter(requests_df, "entity_id")
        new_requests_df = self.requests.unseen(batch_id, requests_df, key_filter)
        addresses_df = key_filter(self._addresses, "parent_id")
        customers_df = key_filter(self._customers)
        deletes_df = changes.find_non_default_addresses(
            addresses_df, customers_df, new_requests_df, per_customer=True
        )
        self.saved.append(batch_id, changes.select_rows(addresses_df, deletes_df))

    def addresses(self) -> DataFrame:
        """Return the address table with all committed deletes applied."""
        return changes.delete_rows(self._addresses, self.saved.read())

    def report(self, remaining_df: DataFrame) -> DataFrame:
        """Count requests, deleted addresses and addresses in ``remaining_df`` per requested id."""
        report_df = with_address_count(
            self.requests.read(), self.saved.read(), "deleted_addresses"
        )
        return with_address_count(report_df, remaining_df, "remaining_addresses")


class LedgerConfirmation(StreamJob):
    """Append a ledger entry to ``confirmed`` once both it and its address have arrived.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict executor
    state, nor could it redistribute a skewed join key. Both sides are buffered in Parquet instead:
    addresses indefinitely, since a key may be logged again, and entries until they are confirmed.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.waiting = self._state("waiting")
        self._addresses = self._table("addresses", "address_entity_id")
        self.confirmed = self._table("confirmed", "id")

    def transform(self, ledger: DataFrame, addresses: DataFrame) -> DataFrame:
        join_key = F.col("entity_id").alias("address_entity_id")
        inserts_df = addresses.select(
            join_key, "parent_id", "created_at", F.lit(False).alias("is_entry")
        )
        entries_df = ledger.select(
            "id", "address_entity_id", F.lit(True).alias("is_entry")
        )
        return entries_df.unionByName(inserts_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = batch_df.filter("is_entry").select("id", "address_entity_id")
        if batch_id:
            entries_df = entries_df.union(self.waiting.batch(batch_id - 1))
        self._addresses.append(batch_id, batch_df.filter("NOT is_entry").drop("id"))
        join_key = "address_entity_id"
        lookup_df = KeyPushdownFilter(entries_df, join_key)(
            self._addresses.before(batch_id + 1), join_key
        )
        joined_df = materialize(
            lookup_join(entries_df, lookup_df, join_key, "left", spread_by="id")
        )
        confirmed_df = joined_df.filter("NOT is_entry").select(
            batch_df.drop("is_entry").columns
        )
        pending_df = joined_df.filter("is_entry IS NULL").select(entries_df.columns)
        concurrently(
            self.spark,
            partial(self.confirmed.append, batch_id, confirmed_df),
            partial(self.waiting.write, batch_id, 1, pending_df),
        )


def _sum_request_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("entity_id").agg(F.sum("requests").alias("requests"))
