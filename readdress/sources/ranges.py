"""Copy-on-write tables partitioned by key range, so a change rewrites only the affected ranges.

Each range is an immutable Parquet partition. A table version is a small manifest, the *listing*,
that records the location of each range. The next version points to new directories for the changed
ranges and reuses the rest, and a snapshot is just a copy of the listing.

Keys are unique, so a range has at most ``width`` rows, which rules out hot partitions.

One additional column, such as the owner, can have a *secondary index*. Each change then writes a
sorted value-to-range mapping next to the ranges it writes. Index entries reference the range's
directory, so they are valid for every version that lists that directory and never need updating
after a change or rollback.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readdress.errors import BadInput, ChecksFailedError
from readdress.functions import bucket_of, differs, total
from readdress.operators.changes import delete_rows, select_rows
from readdress.operators.checks import content_totals
from readdress.operators.dedupe import distinct_keys
from readdress.operators.diff import diff_rows, differing_keys, find_differing_pairs
from readdress.operators.membership import KeyPushdownFilter, filter_scope
from readdress.operators.stacking import union_with_label
from readdress.sources.scratch import escape_glob_path, materialize

RANGE_COLUMN = "key_range"

# Metadata key on a listing's ``RANGE_COLUMN`` that stores the table layout.
_LAYOUT_KEY = "readdress.ranges"

# Suffix appended to a data directory's path to get the path of its index.
_INDEX = ".index"


@dataclass(frozen=True, eq=False)
class RangePartitionedTable:
    """One version of a table whose ``entity_id`` is unique and never null."""

    ranges: DataFrame
    """One row per non-empty ``key_range``: its ``rows`` count, ``hashes`` and ``location``."""

    width: int
    schema: StructType
    indexed: str | None = None
    """Optional integer column with a secondary index for partition pruning."""

    @classmethod
    def write(
        cls, df: DataFrame, width: int, output_dir: str, indexed: str | None = None
    ) -> RangePartitionedTable:
        """Write ``df`` to the new ``output_dir``, partitioned into ranges of ``width`` keys.

        Choose ``width`` so that a full range produces a file of a few hundred megabytes.
        """
        if width < 1:
            raise ValueError("a range must be at least one key wide")
        if not df.filter(F.isnull("entity_id")).isEmpty():
            raise BadInput("a row without an entity_id belongs to no range")
        return cls(
            _write_range_partitions(df, width, output_dir, indexed),
            width,
            df.schema,
            indexed,
        )

    @classmethod
    def from_listing(cls, listing: DataFrame) -> RangePartitionedTable | None:
        """Load the version described by ``listing``, or return None if it is not a listing."""
        layout = RANGE_COLUMN in listing.columns and listing.schema[
            RANGE_COLUMN
        ].metadata.get(_LAYOUT_KEY)
        if not layout:
            return None
        ranges = listing.withMetadata(RANGE_COLUMN, {})
        schema = StructType.fromDDL(layout["schema"])
        return cls(ranges, layout["width"], schema, layout.get("indexed"))

    def listing(self) -> DataFrame:
        """Return the listing, with layout metadata, to write in order to save this version."""
        layout = {"width": self.width, "schema": self.schema.toDDL()}
        if self.indexed:
            layout["indexed"] = self.indexed
        return self.ranges.withMetadata(RANGE_COLUMN, {_LAYOUT_KEY: layout})

    @cached_property
    def rows(self) -> DataFrame:
        """All rows of the table."""
        return _scan_partitions(self.ranges, self.schema)

    def totals(self) -> DataFrame:
        """Return the table's ``content_totals`` from per-range totals recorded at write time."""
        return self.ranges.agg(
            *(total(name).alias(name) for name in ("rows", "hashes"))
        )

    def rows_in(self, key_ranges: DataFrame) -> DataFrame:
        """Read the rows of each ``key_range`` in ``key_ranges`` without scanning other ranges."""
        return _scan_partitions(
            self.ranges.join(key_ranges, RANGE_COLUMN, "left_semi"), self.schema
        )

    def ranges_with(self, column: str, ids: DataFrame) -> DataFrame:
        """Return the ranges in which ``column`` may match an ``entity_id`` in ``ids``.

        The result is exact for the indexed column. A column that is neither indexed nor the key
        allows no pruning, so all ranges are returned.
        """
        if column == "entity_id":
            return self.ranges.join(self._ranges_of(ids), RANGE_COLUMN, "left_semi")
        if column != self.indexed:
            return self.ranges
        index_path = F.regexp_replace(
            "location", f"/{RANGE_COLUMN}=[^/]*$", _INDEX
        ).alias("location")
        schema = StructType([self.schema[column]]).add("location", "string")
        index = KeyPushdownFilter(ids, "entity_id")(
            _scan_partitions(self.ranges.select(index_path).distinct(), schema), column
        )
        matched_locations = filter_scope(
            index, column, ids, spread_by="location"
        ).select("location")
        return self.ranges.join(matched_locations.distinct(), "location", "left_semi")

    def last_rows(self) -> DataFrame:
        """Read the rows of the range that contains the highest key."""
        return _scan_partitions(
            self.ranges.orderBy(F.desc(RANGE_COLUMN)).limit(1), self.schema
        )

    def rows_apart_from(self, other: RangePartitionedTable) -> DataFrame:
        """Read the ranges not shared with ``other``. Only their rows can differ between the two."""
        return _scan_partitions(
            self.ranges.join(other.ranges, "location", "left_anti"), self.schema
        )

    def changed(
        self,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        output_dir: str,
    ) -> RangePartitionedTable:
        """Return the version produced by applying ``transform`` to the rows matching ``keys``.

        ``transform`` may update, delete or insert rows for those keys. Only their ranges are read,
        and only ranges in which a row actually changes are written to the new ``output_dir``.
        """
        keys = materialize(distinct_keys(keys, "entity_id"))
        if keys.isEmpty():
            return self
        before = materialize(select_rows(self.rows_in(self._ranges_of(keys)), keys))
        after = materialize(select_rows(transform(before), keys))
        return self._edited(find_differing_pairs(after, before), output_dir)

    def replaced(self, df: DataFrame, output_dir: str) -> RangePartitionedTable:
        """Return a version equal to ``df``, comparing all rows but writing only changed ranges."""
        return self._edited(diff_rows(df, self.rows), output_dir)

    def rewound(
        self,
        keys: DataFrame,
        after: RangePartitionedTable,
        before: RangePartitionedTable,
    ) -> tuple[RangePartitionedTable, DataFrame]:
        """Roll back the change from ``before`` to ``after`` wherever no rewrite is needed.

        Ranges unchanged since ``after`` revert to their location in ``before``. Also returns the
        ``keys`` whose range has changed since then, which must be rolled back row by row.
        """
        diverged = materialize(
            self.compare(after).filter("NOT reused").select(RANGE_COLUMN)
        )
        retained = self.ranges.join(diverged, RANGE_COLUMN, "left_semi")
        ranges = retained.unionByName(
            before.ranges.join(diverged, RANGE_COLUMN, "left_anti")
        )
        keys_with_range = distinct_keys(keys, "entity_id").select(
            "*", _range(self.width)
        )
        return replace(self, ranges=ranges), keys_with_range.join(
            diverged, RANGE_COLUMN, "left_semi"
        )

    def compare(self, previous: RangePartitionedTable) -> DataFrame:
        """Return the current ``row_count`` and a ``reused`` flag per range in either version."""
        old_locations = previous.ranges.select(
            RANGE_COLUMN, F.col("location").alias("old_location")
        )
        return self.ranges.join(old_locations, RANGE_COLUMN, "full").select(
            RANGE_COLUMN,
            F.zeroifnull("rows").alias("row_count"),
            (~differs("location", "old_location")).alias("reused"),
        )

    def changes_since(self, previous: RangePartitionedTable) -> DataFrame:
        """Extend ``compare`` with ``changed_rows``, counted by diffing the unshared ranges."""
        comparison = self.compare(previous)
        changed_keys = differing_keys(
            self.rows_apart_from(previous), previous.rows_apart_from(self)
        )
        with_counts = comparison.join(
            changed_keys.groupBy(_range(self.width)).count(), RANGE_COLUMN, "left"
        )
        changed_rows = F.zeroifnull("count").alias("changed_rows")
        return with_counts.select(RANGE_COLUMN, "row_count", changed_rows, "reused")

    def _edited(self, changes: DataFrame, output_dir: str) -> RangePartitionedTable:
        """Rewrite the ranges affected by ``changes`` and reconcile their old and new totals."""
        changes = materialize(changes.select("entity_id", "live", "saved"))
        affected_ranges = self._ranges_of(changes)
        cast_columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        added, removed = (
            changes.filter(F.isnotnull(side)).select(f"{side}.*").select(cast_columns)
            for side in ("live", "saved")
        )
        merged = delete_rows(self.rows_in(affected_ranges), changes).union(added)
        new_ranges = _write_range_partitions(
            merged, self.width, output_dir, self.indexed
        )

        old_totals = self.ranges.join(affected_ranges, RANGE_COLUMN, "left_semi").drop(
            "location"
        )
        output_totals = new_ranges.drop("location").union(
            _aggregate_range_totals(removed, self.width)
        )
        signed_totals = union_with_label(
            "sign",
            {
                1: old_totals.union(_aggregate_range_totals(added, self.width)),
                -1: output_totals,
            },
        )
        deltas = (
            F.sum(F.col("sign") * F.col(name)).alias(name)
            for name in ("rows", "hashes")
        )
        if (
            not signed_totals.groupBy(RANGE_COLUMN)
            .agg(*deltas)
            .filter("rows != 0 OR hashes != 0")
            .isEmpty()
        ):
            raise ChecksFailedError(["ranges_complete"])
        return replace(
            self,
            ranges=self.ranges.join(affected_ranges, RANGE_COLUMN, "left_anti").union(
                new_ranges
            ),
        )

    def _ranges_of(self, keys: DataFrame) -> DataFrame:
        return keys.select(_range(self.width)).distinct()


def _scan_partitions(partitions: DataFrame, schema: StructType) -> DataFrame:
    """Read the Parquet directory at each ``location``.

    This collects one path per directory to the driver, much as any scan collects one per file.
    """
    spark = partitions.sparkSession
    if paths := [
        escape_glob_path(path) for (path,) in partitions.select("location").collect()
    ]:
        return spark.read.schema(schema).parquet(*paths)
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


def _range(width: int) -> Column:
    return bucket_of("entity_id", width).alias(RANGE_COLUMN)


def _aggregate_range_totals(df: DataFrame, width: int) -> DataFrame:
    return df.groupBy(_range(width)).agg(*content_totals(df.columns))


def _write_range_partitions(
    df: DataFrame, width: int, output_dir: str, indexed: str | None
) -> DataFrame:
    """Write one sorted file per range, then read the output back to build its index and listing."""
    partitioned = df.select("*", _range(width)).repartition(RANGE_COLUMN)
    partitioned.sortWithinPartitions(RANGE_COLUMN, "entity_id").write.partitionBy(
        RANGE_COLUMN
    ).parquet(output_dir)
    stored = df.sparkSession.read.schema(partitioned.schema).parquet(
        escape_glob_path(output_dir)
    )
    location = F.concat(F.lit(f"{output_dir}/{RANGE_COLUMN}="), RANGE_COLUMN)
    if indexed:
        index_entries = (
            stored.select(indexed, RANGE_COLUMN)
            .dropna()
            .distinct()
            .orderBy(indexed, RANGE_COLUMN)
        )
        index_entries.select(indexed, location.alias("location")).write.parquet(
            output_dir + _INDEX
        )
    return materialize(
        _aggregate_range_totals(stored.drop(RANGE_COLUMN), width).withColumn(
            "location", location
        )
    )
