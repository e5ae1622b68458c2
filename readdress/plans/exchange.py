"""Reconcile a live table with a backup at a remote site, without transferring matching rows.

The sites communicate through a single folder, which can be shared or copied between them:

1. Each site writes a difference estimator for its rows (``answer``).
2. ``settle`` uses both to estimate the size of the difference and requests summaries of that size.
3. Each site writes its summary. ``settle`` decodes them and requests any overloaded partitions
   again at twice the capacity, until all partitions are decoded.
4. The keys are written only once they account for the entire difference between the estimators.
5. To sync the backup, the live site writes the rows for just those keys (``ship``), and the backup
   site builds a new backup from them (``refresh``).

Every step can be retried after a crash, even by another application. Nothing is overwritten.
"""

import uuid
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.concurrency import concurrently
from readdress.errors import ChecksFailedError, RunConflict
from readdress.functions import total, verdict
from readdress.operators import summaries
from readdress.operators.changes import delete_rows, select_rows
from readdress.operators.summaries import Shape
from readdress.sources.scratch import (
    glob,
    escape_glob_path,
    materialize,
    temporary_tables,
)
from readdress.sources.tables import write_table

SIDES = LIVE, BACKUP = "live", "backup"

_REQUEST = "request"
_DECODED = "decoded"
_DIFFERENCES = "differences"
_VERDICT = "verdict"
_TRANSFERRED_ROWS = "rows"


class Exchange:
    """The reconciliation of one table, with its state persisted in ``folder``.

    Each task decodes about ``part_rows`` differing rows. Each retry doubles a partition's capacity,
    so one that is still undecoded after ``max_requests`` implies duplicate keys, and the
    reconciliation fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        part_rows: int = 4096,
        max_requests: int = 12,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._part_rows = part_rows
        self._max_requests = max_requests

    @property
    def is_settled(self) -> bool:
        return bool(self._find(_VERDICT))

    def answer(self, side: str, row_hashes: DataFrame) -> None:
        """Write the current step's response for ``side``, using only its ``hash_rows`` output."""
        if side not in SIDES:
            raise ValueError(f"a side is {LIVE!r} or {BACKUP!r}, not {side!r}")
        step = self._step()
        if self._find(f"{step}/{side}"):
            return
        request = self._request(step) if step else None
        summary = (
            summaries.summarize(row_hashes, *request)
            if request
            else summaries.build_difference_estimator(row_hashes)
        )
        self._store(f"{step}/{side}", summary)

    def settle(self) -> bool:
        """Process both responses. Return True when done, or False if another round is needed."""
        if self.is_settled:
            return True
        step = self._step()
        responses = [self._read(f"{step}/{side}") for side in SIDES]
        if step:
            shape, _ = self._request(step)
            decoded = self._store(
                f"{step}/{_DECODED}", summaries.decode(*responses, shape)
            )
            shape, pending_parts = shape.halved(decoded.filter(F.isnull("sign")))
        else:
            diff_estimate = summaries.estimate_difference(*responses)
            shape = Shape.for_difference(diff_estimate, self._part_rows)
            pending_parts = self.spark.range(shape.parts if diff_estimate else 0).toDF(
                "part"
            )

        if pending_parts.isEmpty():
            self._conclude(step)
            return True
        if step >= self._max_requests:
            raise ChecksFailedError(["all_parts_decoded"])
        shape_columns = {
            name: F.lit(value).cast("long") for name, value in asdict(shape).items()
        }
        self._store(
            f"{step + 1}/{_REQUEST}",
            pending_parts.withColumns(shape_columns).hint("rebalance"),
        )
        return False

    def differences(self) -> DataFrame:
        """Return ``entity_id``, ``in_live`` and ``in_backup`` for every key whose rows differ."""
        return self._read(_DIFFERENCES)

    def verdict(self) -> DataFrame:
        """Return one row with the match result, table row counts and data transfer metrics."""
        return self._read(_VERDICT)

    def ship(self, live: DataFrame) -> DataFrame:
        """Write and return the full live rows that are missing or different in the backup."""
        return self._store(
            _TRANSFERRED_ROWS, select_rows(live, self.differences().filter("in_live"))
        )

    def refresh(
        self, backup: DataFrame, path: str, columns: list[str] | None = None
    ) -> DataFrame:
        """Sync ``backup`` using the transferred rows, write it to a new ``path`` and return it.

        Nothing is written unless the result matches the live table's estimator, so this fails if a
        table changed after it was summarized. ``columns`` must be the columns that were compared;
        rows that differ only in other columns keep their backup values.
        """
        refreshed = delete_rows(backup, self.differences()).unionByName(
            self._read(_TRANSFERRED_ROWS)
        )
        estimator = summaries.build_difference_estimator(
            summaries.hash_rows(refreshed, columns)
        )
        if summaries.estimate_difference(self._read(f"0/{LIVE}"), estimator):
            raise ChecksFailedError(["backup_refreshed"])
        return write_table(refreshed, path)

    def _conclude(self, num_steps: int) -> None:
        empty_df = self.spark.range(0).selectExpr(
            "id part", "id sign", "id key", "id digest"
        )
        decoded = (self._read(f"{step + 1}/{_DECODED}") for step in range(num_steps))
        diff_rows = reduce(DataFrame.union, decoded, empty_df).filter(
            F.isnotnull("sign")
        )
        estimators = [self._read(f"0/{side}") for side in SIDES]
        # This also fails if a table changed between rounds.
        if not summaries.is_diff_complete(diff_rows, *estimators):
            raise ChecksFailedError(["difference_explained"])

        presence_flags = (F.max("sign") > 0).alias("in_live"), (
            F.min("sign") < 0
        ).alias("in_backup")
        keys = self._store(
            _DIFFERENCES,
            diff_rows.groupBy(F.col("key").alias("entity_id")).agg(*presence_flags),
        )
        response_paths = [
            self._find(f"{step}/{side}")
            for step in range(num_steps + 1)
            for side in SIDES
        ]
        request_paths = [
            self._find(f"{step + 1}/{_REQUEST}") for step in range(num_steps)
        ]
        files = self.spark.read.format("binaryFile").load(
            response_paths + request_paths
        )
        metrics = {
            "live_rows": estimators[0].agg(total("rows")),
            "backup_rows": estimators[1].agg(total("rows")),
            "cells_exchanged": self.spark.read.parquet(*response_paths).agg(
                F.count("*")
            ),
            "bytes_exchanged": files.agg(total("length")),
        }
        report = keys.agg(F.count("*").alias("differing_keys")).select(
            verdict(F.col("differing_keys") == 0).alias("tables_match"),
            "differing_keys",
            *(metric.scalar().alias(name) for name, metric in metrics.items()),
            F.lit(num_steps).alias("requests"),
        )
        self._store(_VERDICT, report)

    def _step(self) -> int:
        """Return the number of stored requests. Step 0, the estimator exchange, has no request."""
        step = 0
        while self._find(f"{step + 1}/{_REQUEST}"):
            step += 1
        return step

    def _request(self, step: int) -> tuple[Shape, DataFrame]:
        request = self._read(f"{step}/{_REQUEST}")
        return Shape(**request.drop("part").first().asDict()), request

    def _find(self, name: str) -> str | None:
        """Return the path of a successful write of table ``name``, or None if there is none."""
        markers = glob(self.spark, self.folder, f"{name}/*/_SUCCESS")
        return (
            escape_glob_path(markers[0].removesuffix("/_SUCCESS")) if markers else None
        )

    def _read(self, name: str) -> DataFrame:
        if not (path := self._find(name)):
            raise RunConflict(f"{self.folder} has no {name} yet")
        return self.spark.read.parquet(path)

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        if not self._find(name):
            df.write.parquet(f"{self.folder}/{name}/{uuid.uuid4().hex}")
        return self.spark.read.schema(df.schema).parquet(self._find(name))


def reconcile(
    exchange: Exchange,
    live: DataFrame,
    backup: DataFrame,
    columns: list[str] | None = None,
) -> DataFrame:
    """Run both sides of ``exchange`` to completion and return the differing keys.

    Rows are compared on ``columns`` (all by default). Each table is read once, regardless of the
    number of requests.
    """
    run_concurrently = partial(concurrently, exchange.spark)
    with temporary_tables():
        row_hashes = (summaries.hash_rows(df, columns) for df in (live, backup))
        hashes_by_side = dict(
            zip(
                SIDES,
                run_concurrently(*(partial(materialize, df) for df in row_hashes)),
            )
        )
        while not exchange.is_settled:
            run_concurrently(
                *(
                    partial(exchange.answer, *side_args)
                    for side_args in hashes_by_side.items()
                )
            )
            exchange.settle()
    return exchange.differences()
