"""Read directories of CSV files with differing headers, preserving record order.

Spark's CSV source applies one header to every file in a directory, cannot distinguish a missing
field from an empty one, and reads each file in a single task in multiline mode. Here each task
splits byte ranges into records and binds them to their own file's header, so one large file
parallelizes as well as many small ones. Native Spark expressions then parse the fields.

Files are UTF-8, with or without a BOM, with LF or CRLF line endings. Every file, regardless of its
name, and every record is either read or reported. A malformed record is quarantined without
affecting adjacent records.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from readdress.functions import total
from readdress.schema import (
    EXPORT_HEADERS,
    EXPORT_SEPARATOR,
    FEED_HEADERS,
    FEED_SEPARATOR,
)
from readdress.sources.byte_ranges import COMPRESSED_FILE_PATTERN, ByteRangeReader
from readdress.sources.listing import list_files
from readdress.sources.records import (
    SPLIT_SUMMARY_FIELDS,
    CsvDialect,
    LineBlock,
    align_splits_to_records,
)
from readdress.sources.scratch import exists, materialize, qualified_uri

# Optional Parquet table in the input directory that maps each ``file_name`` to a ``given_name``.
MANIFEST = "_manifest/files"

# Fault codes for skipped files and malformed records, respectively.
EMPTY, BAD_HEADER = "empty", "bad_header"
UNCLOSED_QUOTE = "unclosed_quote"
NOT_UTF8 = "not_utf8"

# Target bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPENING_BYTES = 16 << 20, 32 << 10

# Maximum split size, and the approximate maximum bytes per task.
_SPLIT_BYTES = 16 << 20
_MOST_TASK_BYTES = 256 << 20

_SPLIT = {
    "path": pa.string(),
    "file_name": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_RECORD = {
    "file_name": pa.string(),
    "record_no": pa.int64(),
    "fault": pa.string(),
    "missing_headers": pa.int32(),
    "raw": pa.binary(),
    "places": pa.list_(pa.int32()),
    "width": pa.int32(),
}

ReaderFactory = Callable[[], ByteRangeReader]


@dataclass(frozen=True)
class Delivery:
    """A set of CSV files, parsed into records and materialized once."""

    records: DataFrame
    """Record 0 represents the file and its header. Later records hold the values of ``columns``."""

    columns: tuple[str, ...]

    def rows(self) -> DataFrame:
        """Return the valid data records, with empty fields as null.

        ``src_order`` sorts them by file name, then by record number.
        """
        src_order = F.struct("file_name", "record_no").alias("src_order")
        valid_records = self.records.where("record_no > 0 AND fault IS NULL")
        return valid_records.select("file_name", "record_no", *self.columns, src_order)

    def files(self) -> DataFrame:
        """Return one row per file, with its ``fault`` if skipped and its missing header count."""
        return self.records.where("record_no = 0").select(
            "file_name", "fault", "missing_headers"
        )

    def skipped_files(self) -> DataFrame:
        """Return the ``files`` that were skipped because of a file-level fault."""
        return self.files().where(F.isnotnull("fault"))

    def damaged_records(self) -> DataFrame:
        """Return the malformed records with their position, ``fault`` and ``raw`` bytes."""
        malformed = self.records.where("record_no > 0 AND fault IS NOT NULL")
        return malformed.select("file_name", "record_no", "fault", "raw")

    def losses(self) -> DataFrame:
        """Return the files (as record 0) and records whose data is missing from ``rows``."""
        return self.records.where(F.col("fault") != EMPTY).select(
            "file_name", "record_no", "fault"
        )

    def file_report(self) -> DataFrame:
        """Return each file's ``status`` and valid record counts: total, too short and too long."""
        file_fault = F.max(F.when(F.col("record_no") == 0, F.col("fault")))
        counts = {
            "records": F.count("surplus"),
            "short_records": F.count_if(F.col("surplus") < 0),
            "long_records": F.count_if(F.col("surplus") > 0),
        }
        default_status = F.when(counts["records"] == 0, "no_rows").otherwise("ok")
        return self.records.groupBy("file_name").agg(
            F.max("missing_headers").alias("missing_headers"),
            F.coalesce(F.max("fault"), default_status).alias("status"),
            *(
                F.when(file_fault.isNull(), count).alias(name)
                for name, count in counts.items()
            ),
        )


def read_csv_dataset(
    spark: SparkSession, path: str, headers: Mapping[str, str], sep: str
) -> Delivery:
    """Parse a single CSV file, or all files under a directory, into records.

    ``headers`` maps each required header to its output column. Files are named by their path
    relative to the directory, unless a manifest in the directory overrides the name.
    """
    dialect = CsvDialect(sep)
    files = list_files(spark, path)
    if exists(spark, manifest_path := f"{path}/{MANIFEST}"):
        manifest = spark.read.schema("file_name string, given_name string").parquet(
            manifest_path
        )
        files = (
            files.where(~F.col("file_name").startswith(MANIFEST))
            .join(manifest, "file_name", "left")
            .withColumn("file_name", F.coalesce("given_name", "file_name"))
        )
    step = _split_bytes(spark)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_split = (F.col("size") > step) | (
        F.col("path").rlike(COMPRESSED_FILE_PATTERN) & (F.col("size") > 0)
    )
    total_bytes, any_split = files.agg(
        total(F.col("size") + _OPENING_BYTES), F.bool_or(is_split)
    ).first()
    tasks = max(
        min(shuffle_partitions, total_bytes // _TASK_BYTES + 1),
        total_bytes // _MOST_TASK_BYTES,
    )
    scan = partial(_scan_splits, qualified_uri(spark, path), tasks)

    whole_file_exprs = (
        "0L AS start",
        "size AS end",
        "0L AS records_before",
        "size AS header_end",
    )
    splits = files.where(~is_split).selectExpr("path", "file_name", *whole_file_exprs)
    if any_split:
        offsets = _compute_split_offsets(files.where(is_split), step)
        summaries = scan(
            offsets,
            partial(_summarise_splits, dialect, step),
            _SPLIT | SPLIT_SUMMARY_FIELDS,
        )
        splits = splits.union(align_splits_to_records(summaries).select(splits.columns))
    records = scan(splits, partial(_extract_records, dialect, list(headers)), _RECORD)
    columns = tuple(headers.values())
    return Delivery(materialize(_parse_fields(records, dialect, columns)), columns)


def read_address_feed(
    spark: SparkSession, path: str, sep: str = FEED_SEPARATOR
) -> Delivery:
    """Read address feed files. The result's ``rows()`` can be passed to any job as its feed."""
    return read_csv_dataset(spark, path, FEED_HEADERS, sep)


def read_customer_export(
    spark: SparkSession, path: str, sep: str = EXPORT_SEPARATOR
) -> Delivery:
    """Read customer export files. The result's ``rows()`` is a raw export, including duplicates."""
    return read_csv_dataset(spark, path, EXPORT_HEADERS, sep)


def _split_bytes(spark: SparkSession) -> int:
    """Return Spark's configured split size, capped because each split is held fully in memory."""
    return min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _SPLIT_BYTES,
    )


def _compute_split_offsets(files: DataFrame, step: int) -> DataFrame:
    last_byte = F.when(F.col("path").rlike(COMPRESSED_FILE_PATTERN), 0).otherwise(
        F.col("size") - 1
    )
    offsets = F.explode(F.sequence(F.lit(0), last_byte, F.lit(step)))
    return files.select("path", "file_name", offsets.alias("start"))


def _scan_splits(
    uri: str,
    tasks: int,
    splits: DataFrame,
    scan: Callable[[ReaderFactory, Iterator[dict]], Iterator[dict]],
    columns: dict[str, pa.DataType],
) -> DataFrame:
    """Distribute splits across tasks, where ``scan`` converts each file's splits to batches."""
    schema = pa.schema(columns)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, _ = FileSystem.from_uri(uri)
        task_splits = (split for batch in batches for split in batch.to_pylist())
        for path, file_splits in groupby(task_splits, itemgetter("path")):
            for batch_data in scan(
                partial(ByteRangeReader, filesystem, path), file_splits
            ):
                yield pa.record_batch(batch_data, schema=schema)

    offset_key = F.when(~F.col("path").rlike(COMPRESSED_FILE_PATTERN), F.col("start"))
    partitioned = splits.repartition(tasks, "path", offset_key).sortWithinPartitions(
        "path", "start"
    )
    return partitioned.mapInArrow(scan_partition, from_arrow_schema(schema))


def _summarise_splits(
    dialect: CsvDialect, step: int, open_file: ReaderFactory, splits: Iterator[dict]
) -> Iterator[dict]:
    file = open_file()
    for split in splits:
        blocks = file.lines(split["start"], step)
        if split["start"] == 0:
            # A compressed file may turn out to be empty, and must still be reported.
            blocks = chain([next(blocks, (0, b""))], blocks)
        for start, data in blocks:
            byte_range = {"start": start, "end": start + len(data)}
            row = split | byte_range | LineBlock(dialect, data, start).summary()
            yield {name: [value] for name, value in row.items()}


def _extract_records(
    dialect: CsvDialect,
    wanted: list[str],
    open_file: ReaderFactory,
    splits: Iterator[dict],
) -> Iterator[dict]:
    """Yield batches of ``raw`` records with their file's header metadata.

    ``places`` holds the indices of the ``wanted`` fields and ``width`` the header's field count.
    """
    file, header = open_file(), None
    for split in splits:
        start = split["start"]
        records_before = split["records_before"]
        raw, unclosed = LineBlock(
            dialect, file.read(start, split["end"]), start
        ).records()
        if header is None:
            first_records = raw, unclosed
            if records_before or not len(raw):
                first_records = _read_first_records(
                    dialect, open_file(), split["header_end"]
                )
            header = _bind_header(dialect, wanted, *first_records)
        if start == 0:
            yield _build_record_batch(split | header, record_no=[0])
        if header["fault"]:
            return
        data_slice = slice(int(records_before == 0), None)
        if len(
            record_numbers := np.arange(records_before, records_before + len(raw))[
                data_slice
            ]
        ):
            faults = pc.if_else(unclosed[data_slice], UNCLOSED_QUOTE, None)
            constants = split | header | {"missing_headers": None}
            yield _build_record_batch(
                constants, record_no=record_numbers, raw=raw[data_slice], fault=faults
            )


def _read_first_records(
    dialect: CsvDialect, file: ByteRangeReader, limit: int
) -> tuple[pa.Array, np.ndarray]:
    """Read the file's leading records.

    Only the first, which ends before byte offset ``limit``, is guaranteed to be complete.
    """
    data = b""
    while (size := 8 * len(data) + _OPENING_BYTES) < limit:
        data += file.read(len(data), size)
        parsed = LineBlock(dialect, data[: data.rfind(b"\n") + 1], 0).records(
            closes_later=True
        )
        if len(parsed[0]) > 1:
            return parsed
    return LineBlock(dialect, data + file.read(len(data), limit), 0).records()


def _bind_header(
    dialect: CsvDialect, wanted: list[str], raw: pa.Array, unclosed: np.ndarray
) -> dict:
    if not len(raw):
        return {"fault": EMPTY, "missing_headers": len(wanted)}
    names, is_valid = dialect.names(raw[0].as_py().decode(errors="replace"))
    if (
        (missing_count := sum(name not in names for name in wanted))
        or unclosed[0]
        or not is_valid
    ):
        return {"fault": BAD_HEADER, "missing_headers": missing_count}
    field_indices = [names.index(name) for name in wanted]
    return {
        "fault": None,
        "missing_headers": 0,
        "places": field_indices,
        "width": len(names),
    }


def _build_record_batch(constants: dict, **columns) -> dict:
    """Return ``columns`` with the other ``_RECORD`` columns filled from ``constants``, or null."""
    num_rows = len(columns["record_no"])
    for name in _RECORD.keys() - columns.keys():
        columns[name] = pa.repeat(
            pa.scalar(constants.get(name), _RECORD[name]), num_rows
        )
    return columns


def _parse_fields(
    records: DataFrame, dialect: CsvDialect, columns: tuple[str, ...]
) -> DataFrame:
    """Parse valid records into ``columns`` and keep the ``raw`` bytes of malformed ones."""
    text = F.col("raw").cast("string")
    is_valid = F.isnull("fault")
    encoding_fault = F.when(~F.is_valid_utf8(text), NOT_UTF8)
    validated = records.withColumn("fault", F.coalesce("fault", encoding_fault))
    fields = {
        name: F.get("fields", F.col("places")[i]) for i, name in enumerate(columns)
    }
    parsed = validated.withColumn(
        "fields", F.when(is_valid, dialect.fields(text))
    ).withColumns(fields)
    return parsed.select(
        "file_name",
        "record_no",
        "fault",
        "missing_headers",
        (F.array_size("fields") - F.col("width")).alias("surplus"),
        F.when(~is_valid, F.col("raw")).alias("raw"),
        *(
            F.when(~F.col(c).isin("", '""'), dialect.value(F.col(c))).alias(c)
            for c in columns
        ),
    )
