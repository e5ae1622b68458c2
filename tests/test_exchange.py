"""Test that summaries decode to exactly the differing keys and scale with the difference."""

import pytest
from pyspark.sql import functions as F

from readdress.cli import main
from readdress.errors import ChecksFailedError, RunConflict
from readdress.operators import summaries
from readdress.plans.exchange import BACKUP, LIVE, Exchange, reconcile
from tests.support import frame, rows


def table(spark, num_rows):
    """Create a DataFrame with keys dense around zero, except that every seventh is an outlier."""
    key = F.expr("if(id % 7 = 3, id * 1000000007 * 4001, id - 50)")
    return spark.range(num_rows).select(
        key.alias("entity_id"), F.col("id").alias("value")
    )


def nullify_values_below(df, threshold):
    return df.withColumn("value", F.expr(f"if(value < {threshold}, NULL, value)"))


def expected_changed_keys(df, threshold):
    return [(key, True, True) for key, _ in rows(df.filter(F.col("value") < threshold))]


def test_exchange_size_scales_with_difference_not_row_count(spark, tmp_path):
    cell_counts = {}
    for num_rows, num_changes in [
        (20_000, 0),
        (20_000, 30),
        (400_000, 30),
        (20_000, 3000),
    ]:
        exchange = Exchange(spark, f"{tmp_path}/{num_rows}-{num_changes}", 500)
        live = table(spark, num_rows)
        assert rows(
            reconcile(exchange, live, nullify_values_below(live, num_changes))
        ) == expected_changed_keys(live, num_changes)
        result = exchange.verdict().first()
        assert (
            result[:4] == (str(not num_changes), num_changes, num_rows, num_rows)
            and result.bytes_exchanged > 0
        )
        cell_counts[num_rows, num_changes] = result.cells_exchanged
    baseline_cells = cell_counts[20_000, 0]
    assert all(
        cells - baseline_cells <= 25 * num_changes
        for (_, num_changes), cells in cell_counts.items()
    )


def test_retries_only_overflowed_partitions(shuffling, tmp_path, monkeypatch):
    monkeypatch.setattr(summaries, "estimate_difference", lambda *_: 1200)
    exchange = Exchange(shuffling, str(tmp_path), 50)
    live = table(shuffling, 3000)
    assert rows(
        reconcile(exchange, live, nullify_values_below(live, 1000))
    ) == expected_changed_keys(live, 1000)
    assert exchange.verdict().first().requests > 1
    retry_request = shuffling.read.parquet(f"{tmp_path}/2/request/*")
    assert 0 < retry_request.count() < retry_request.first().parts


def test_duplicate_keys_fail_without_partial_result(spark, tmp_path):
    exchange = Exchange(spark, str(tmp_path), max_requests=2)
    live = table(spark, 100)
    with pytest.raises(ChecksFailedError, match="all_parts_decoded"):
        reconcile(
            exchange,
            live.union(live.filter("value = 5")),
            nullify_values_below(live, 9),
        )
    with pytest.raises(RunConflict):
        exchange.differences()


def test_detects_table_modified_between_rounds(spark, tmp_path):
    exchange = Exchange(spark, str(tmp_path))
    live = table(spark, 100)
    with pytest.raises(ChecksFailedError, match="difference_explained"):
        for num_changes in (3, 2):
            exchange.answer(
                LIVE, summaries.hash_rows(nullify_values_below(live, num_changes))
            )
            exchange.answer(BACKUP, summaries.hash_rows(live))
            assert not exchange.settle()


def test_reconcile_and_refresh_with_per_site_cli_commands(spark, tmp_path, capsys):
    rows_by_side = {
        LIVE: [
            (0, "a", None),
            (1, "ab", "c"),
            (2, "é", ""),
            (3, None, None),
            (-(2**63), "x", ""),
        ],
        BACKUP: [
            (0, None, "a"),
            (1, "a", "bc"),
            (2, "é", ""),
            (3, None, None),
            (4, "x", ""),
        ],
    }
    for side, side_rows in rows_by_side.items():
        df = frame(spark, "entity_id long, a string, b string", side_rows)
        df.select(sorted(df.columns, reverse=side == LIVE)).write.save(
            f"{tmp_path}/{side}"
        )

    def run_cli(command):
        return main([*command.split(), "--exchange", f"{tmp_path}/to and [fro]"], spark)

    assert run_cli("reconcile") == 1 and "has no 0/live" in capsys.readouterr().err
    for exit_code in (1, 0):
        assert [
            run_cli(f"summarize --side {s} --table {tmp_path}/{s}")
            for s in rows_by_side
        ] == [0, 0]
        assert run_cli(f"reconcile --out {tmp_path}/keys") == exit_code
    changed = [(key, True, True) for key in range(3)]
    expected = [(-(2**63), True, False), *changed, (4, False, True)]
    assert rows(spark.read.parquet(f"{tmp_path}/keys")) == expected

    refresh_command = f"refresh --table {tmp_path}/{BACKUP} --out {tmp_path}/fresh"
    assert run_cli(refresh_command) == 1 and "has no rows" in capsys.readouterr().err
    assert (
        run_cli(f"ship --table {tmp_path}/{LIVE}") == 0
        and "4 rows" in capsys.readouterr().out
    )
    assert run_cli(refresh_command) == 0
    refreshed = spark.read.parquet(f"{tmp_path}/fresh")
    assert rows(refreshed, "entity_id", "a", "b") == sorted(rows_by_side[LIVE])


def test_refresh_fails_if_backup_changed_after_reconciliation(spark, tmp_path):
    exchange = Exchange(spark, f"{tmp_path}/exchange")
    live = table(spark, 100)
    reconcile(exchange, live, nullify_values_below(live, 3))
    assert exchange.ship(live).count() == 3
    with pytest.raises(ChecksFailedError, match="backup_refreshed"):
        exchange.refresh(nullify_values_below(live, 4), f"{tmp_path}/fresh")
    assert rows(
        exchange.refresh(nullify_values_below(live, 3), f"{tmp_path}/fresh")
    ) == rows(live)
