"""Streaming jobs produce the same results regardless of batch boundaries, crashes and replays."""

import os
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from readdress.errors import RunConflict
from readdress.operators.dedupe import last_per_key
from readdress.schema import DEFAULT_ADDRESS_COLUMNS, LEDGER_SCHEMA
from readdress.sources import scratch
from readdress.streaming.batches import BatchTable, SegmentStore
from readdress.streaming.changes import (
    ContinuousMigration,
    LedgerConfirmation,
    PurgeRequests,
)
from readdress.streaming.feed import (
    CustomerExtract,
    ExportUpsert,
    FeedQuarantine,
    FirstFeedRows,
    HourlyQuality,
)
from readdress.streaming.replay import FileStreamSource
from readdress.streaming.sessions import BuyerSessions
from tests.support import to_row_multiset, frame, ids, keys, rows


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Run a job once per batch. The second batch is written, fails before commit and is replayed."""

    def inject_crash(job):
        original_store = job.store

        def store_then_crash(batch, batch_id):
            original_store(batch, batch_id)
            raise OSError("the application was lost")

        job.store = store_then_crash
        return job

    def run(job_class, batches, **tables):
        make_job = partial(job_class, spark, str(tmp_path / "job"), **tables)
        batches = [
            batch_dfs if isinstance(batch_dfs, tuple) else (batch_dfs,)
            for batch_dfs in batches
        ]
        sources = [FileStreamSource(df) for df in batches[0]]
        for batch_index, batch_dfs in enumerate(batches):
            for source, df in zip(sources, batch_dfs):
                source.deliver(df)
            streams = [source.stream() for source in sources]
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="application was lost"
                ):
                    inject_crash(make_job()).start(*streams).awaitTermination()
            make_job().start(*streams).awaitTermination()
        return make_job()

    return run


def split_into_batches(feed, *src_order_groups):
    return [
        feed.filter(feed.src_order.isin(src_orders)) for src_orders in src_order_groups
    ]


def test_each_customer_is_migrated_once(run_with_crash, feed, customers, addresses):
    batches = split_into_batches(feed, [1], [2, 3, 4], [5, 6, 7, 8])
    job = run_with_crash(
        ContinuousMigration, batches, customers=customers, addresses=addresses
    )
    inserted_df = job.addresses().filter("entity_id > 15")
    assert rows(inserted_df, "entity_id", "parent_id") == [(16, 2), (17, 1), (18, 5)]
    assert rows(job.ledger.read()) == [(1, 16), (2, 17), (3, 18)]
    default_addresses = rows(job.customers(), "entity_id", *DEFAULT_ADDRESS_COLUMNS)
    assert default_addresses == [
        (1, 17, 17),
        (2, 16, 16),
        (3, None, None),
        (4, 14, 14),
        (5, 18, 18),
    ]


def test_each_customer_is_exported_once(run_with_crash, feed, customers):
    job = run_with_crash(
        CustomerExtract,
        split_into_batches(feed, [3, 6], [2, 7, 8]),
        customers=customers,
    )
    assert keys(job.exported.read()) == [1, 5]


def test_every_row_is_either_passed_or_quarantined(run_with_crash, feed, customers):
    job = run_with_crash(
        FeedQuarantine,
        split_into_batches(feed, [1, 2, 8], [3, 4, 5, 6, 7]),
        customers=customers,
    )
    quarantined_df = job.quarantined.read()
    assert rows(quarantined_df, "src_order", "reason") == [
        (6, "unknown_customer"),
        (8, "bad_key"),
    ]
    assert to_row_multiset(job.passed.read()) + to_row_multiset(
        quarantined_df.drop("reason")
    ) == to_row_multiset(feed)


def test_late_arriving_earlier_row_replaces_stored_first_row(run_with_crash, feed):
    job = run_with_crash(FirstFeedRows, split_into_batches(feed, [3, 4], [2, 5]))
    state = rows(
        job.first_rows.read(), "customer_id", "src_order", "postcode", "feed_rows"
    )
    assert state == [(1, 2, None, 2), (3, 4, "7000", 2)]


def test_late_rows_are_aggregated_by_event_time_hour(run_with_crash, feed):
    job = run_with_crash(
        HourlyQuality, split_into_batches(feed, [1, 2, 3, 5, 6], [4, 7, 8])
    )
    expected = [(datetime(2025, 6, 2), 3, 0, 1, 2), (datetime(2025, 6, 3), 3, 0, 0, 0)]
    assert rows(job.hours.read()) == expected


def test_upsert_ignores_stale_export_rows(spark, run_with_crash):
    make_export_df = partial(
        frame,
        spark,
        "src_order int, entity_id string, firstname string, lastname string, phone_number string",
    )
    batches = [
        make_export_df([(5, "1", "Ana", "Paz", "1"), (2, "2", "Eva", "Sosa", "2")]),
        make_export_df([(4, "01", "Anna", "Paz", "9"), (3, "+2", "Eva", "", "NULL")]),
    ]
    lookup_df = run_with_crash(ExportUpsert, batches).lookup.read()
    assert rows(lookup_df) == [(1, 5, "Ana", "Paz", "1"), (2, 3, "Eva", None, None)]


def test_ledger_confirmation_handles_either_arrival_order(
    spark, run_with_crash, addresses
):
    batches = [
        (
            frame(spark, LEDGER_SCHEMA, [(1, 10), (2, 14)]),
            addresses.filter("entity_id < 12"),
        ),
        (
            frame(spark, LEDGER_SCHEMA, [(3, 10), (4, 99)]),
            addresses.filter("entity_id >= 12"),
        ),
    ]
    job = run_with_crash(LedgerConfirmation, batches)
    assert rows(job.confirmed.read(), "id", "parent_id") == [(1, 1), (2, 4), (3, 1)]
    assert rows(job.waiting.batch(1)) == [(4, 99)]


def test_purged_rows_are_backed_up_in_full_exactly_once(
    spark, run_with_crash, customers, addresses
):
    batches = [ids(spark, 1, 3, None), ids(spark, 1, 1, 4, 99)]
    job = run_with_crash(
        PurgeRequests, batches, customers=customers, addresses=addresses
    )
    assert keys(job.saved.read()) == [11, 15]
    assert to_row_multiset(job.addresses()) + to_row_multiset(
        job.saved.read()
    ) == to_row_multiset(addresses)
    report = rows(job.report(job.addresses()))
    assert report == [(1, 3, 1, 1), (3, 1, 0, 1), (4, 1, 1, 1), (99, 1, 0, 0)]


def test_read_skips_partially_written_batch(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "entity_id")
    table.append(0, ids(spark, 1))
    uncommitted_dir = tmp_path / f"{1:010d}-1" / "0000"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert keys(table.read()) == [1]
    table.append(1, ids(spark, 2))
    assert keys(table.read()) == [1, 2]


def test_compaction_limits_segments_merged_on_read(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "k", partial(last_per_key, key="k", order="version")
    )
    for batch_id, row in enumerate([(1, 5), (2, 1), (1, 3), (2, 2), (1, 4)]):
        table.append(batch_id, frame(spark, "k int, version int", [row]))
    assert rows(table.read()) == [(1, 5), (2, 2)]
    segments = {uri.split("/")[-3] for uri in table.read().inputFiles()}
    assert segments == {f"{0:010d}-4", f"{4:010d}-1"}


@pytest.fixture
def forgetful(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.minBatchesToRetain", "1")
    return session


def list_segments(table_dir):
    names = {marker.parts[-3] for marker in table_dir.glob("*/*/_SUCCESS")}
    return sorted(tuple(map(int, name.split("-"))) for name in names)


def test_compacted_segments_are_deleted_when_no_longer_needed_for_replay(
    forgetful, tmp_path
):
    BatchTable(forgetful, str(tmp_path), "entity_id").append(0, ids(forgetful, 0))
    table = BatchTable(forgetful, str(tmp_path), "entity_id")
    for batch_id in [1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        table.append(batch_id, ids(forgetful, batch_id))
        assert keys(table.before(batch_id)) == list(range(batch_id))
    # The first segment is retained because a different BatchTable instance wrote it.
    assert list_segments(tmp_path) == [(0, 1), (0, 4), (4, 4), (8, 1)]
    assert keys(BatchTable(forgetful, str(tmp_path), "entity_id").read()) == list(
        range(9)
    )
    with pytest.raises(RunConflict, match="batch 5"):
        table.before(6)


def test_state_store_retains_segments_needed_to_replay_last_batch(forgetful, tmp_path):
    state_store = SegmentStore(forgetful, str(tmp_path))
    for batch_id in range(6):
        state_store.write(batch_id, 1, ids(forgetful, batch_id))
    assert (
        list_segments(tmp_path) == [(4, 1), (5, 1)] and state_store.count_batches() == 6
    )
    with pytest.raises(RunConflict, match="batch 3"):
        state_store.batch(3)


def test_long_running_stream_limits_paths_per_scan_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch, feed, addresses
):
    scan_calls, original_scan = [], SegmentStore.scan
    monkeypatch.setattr(
        SegmentStore,
        "scan",
        lambda *args: scan_calls.append(args[1:]) or original_scan(*args),
    )
    contact_exprs = ("'Ana' AS firstname", "'Paz' AS lastname", "'011' AS phone_number")
    customers = spark.range(0, 40, 1, 1).selectExpr("id AS entity_id", *contact_exprs)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = (
        spark.readStream.schema(feed.schema)
        .option("maxFilesPerTrigger", 1)
        .csv(str(input_dir))
    )
    list_scratch_tables = partial(
        scratch.glob, spark, scratch.require_checkpoint_dir(spark), "readdress/stage-*"
    )
    initial_tables = set(list_scratch_tables())

    for batch_ids in (range(19), range(19, 40)):
        for n in batch_ids:
            (input_dir / f"{n}.csv").write_text(
                f"{2 * n},{n},first\n{2 * n + 1},{n // 2},again\n"
            )
            os.utime(input_dir / f"{n}.csv", (n, n))
        job = ContinuousMigration(spark, str(tmp_path / "job"), customers, addresses)
        job.start(stream).awaitTermination()

    inserted_rows = rows(
        job.new_addresses.read(), "ledger_id", "entity_id", "parent_id", "street"
    )
    assert inserted_rows == [(n + 1, 16 + n, n, "first") for n in range(40)]
    assert max(map(len, scan_calls)) <= 7
    assert set(list_scratch_tables()) <= initial_tables


def test_closed_sessions_are_evicted_from_state_and_corrected_by_late_rows(
    spark, run_with_crash
):
    def at_minute(minutes):
        return datetime(2025, 6, 2) + timedelta(minutes=minutes)

    rows_by_batch = [
        [
            (1, "1", 0),
            (2, "1", 60),
            (3, "2", 61),
            (4, "3", 130),
            (5, "3", 70),
            (6, "2", 220),
        ],
        # Row 7 merges two closed sessions, and row 8 merges a closed session with an open one.
        # Row 9 is just ahead of the watermark, so it is not late.
        [(7, "01", 30), (8, "3", 100), (9, "4", 100.0001), (10, "x", 9000)],
        [(11, "2", 250.0001), (12, "5", 900), (13, "2", -50)],
    ]
    schema = "src_order long, buyer_id string, submitted_at timestamp_ntz"
    batches = [
        frame(spark, schema, [(*row[:2], at_minute(row[2])) for row in batch_rows])
        for batch_rows in rows_by_batch
    ]
    settings = {"gap": timedelta(minutes=30), "delay": timedelta(hours=2)}
    job = run_with_crash(BuyerSessions, batches, **settings)

    assert rows(job.sessions()) == [
        (1, at_minute(0), at_minute(60), 1, 3, 1, False),
        (2, at_minute(-50), at_minute(-50), 13, 1, 1, False),
        (2, at_minute(61), at_minute(61), 3, 1, 0, False),
        (2, at_minute(220), at_minute(220), 6, 1, 0, False),
        (2, at_minute(250.0001), at_minute(250.0001), 11, 1, 0, False),
        (3, at_minute(70), at_minute(130), 4, 3, 1, False),
        (4, at_minute(100.0001), at_minute(100.0001), 9, 1, 0, False),
        (5, at_minute(900), at_minute(900), 12, 1, 0, True),
    ]
    assert rows(job.late_rows.read()) == [
        (7, "01", at_minute(30)),
        (8, "3", at_minute(100)),
        (13, "2", at_minute(-50)),
    ]
    closed_session_keys = [
        keys(job.changes.before(batch_id), "first_src_order") for batch_id in (1, 2)
    ]
    assert closed_session_keys == [[1, 2, 3, 5], [1, 3]]
