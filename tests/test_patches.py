"""Patches contain only changed values, replay in both directions, and fail on conflicts."""

import json
import random
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from readdress.cli import main
from readdress.errors import ChecksFailedError
from readdress.operators.patches import (
    apply_patches,
    find_chain_breaks,
    compose_patches,
    make_patches,
    explode_patches,
)
from readdress.plans.change_log import verify_log, record_changes, squash_logs
from tests.support import (
    to_row_multiset,
    frame,
    physical_plan,
    rows,
    create_wide_table,
    measure_shuffle_bytes,
)

SCHEMA = "entity_id long, city string, fax string, code long, seen timestamp_ntz"

# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 1)

BACKUP_ROWS = [
    (1, "Azul", "1", 7, None),
    (2, "null", None, 0, None),
    (3, "", None, None, None),
]
LIVE_ROWS = [
    (1, None, "1", 2**63 - 1, DST_GAP_TIMESTAMP),
    (2, "null", None, 0, None),
    (4, '"\\\n', *[None] * 3),
]


@pytest.fixture
def tables(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return frame(session, SCHEMA, LIVE_ROWS), frame(session, SCHEMA, BACKUP_ROWS)


def test_patches_distinguish_null_from_missing_and_preserve_timestamps(tables):
    live, backup = tables
    log = make_patches(live, backup)

    def build_patch(**values):
        return {name: {"old": old, "new": new} for name, (old, new) in values.items()}

    update_patch = build_patch(
        city=("Azul", None), code=(7, 2**63 - 1), seen=(None, str(DST_GAP_TIMESTAMP))
    )
    assert [(key, action, json.loads(patch)) for key, action, patch in rows(log)] == [
        (1, "update", update_patch),
        (3, "delete", build_patch(entity_id=(3, None), city=("", None))),
        (4, "insert", build_patch(entity_id=(None, 4), city=(None, '"\\\n'))),
    ]
    assert to_row_multiset(apply_patches(backup, log)) == to_row_multiset(live)
    assert to_row_multiset(apply_patches(live, log, backwards=True)) == to_row_multiset(
        backup
    )
    assert apply_patches(backup, log).dtypes == live.dtypes


def test_corrupted_log_fails_verification(tables, tmp_path):
    # Deliberately corrupt one old value, which only the backward replay can detect.
    corrupted_patch = F.replace("patch", F.lit("Azul"), F.lit("azul"))
    with pytest.raises(ChecksFailedError) as exc_info:
        verify_log(
            make_patches(*tables).withColumn("patch", corrupted_patch),
            *tables,
            str(tmp_path),
        )
    assert exc_info.value.failed == ["rebuilt_backup"]


def test_backward_replay_preserves_later_edits_and_fails_on_conflicts(
    spark, tables, tmp_path
):
    later_rows = [
        (1, "Salta", "2", 2**63 - 1, DST_GAP_TIMESTAMP),
        *LIVE_ROWS[1:],
        (5, *[None] * 4),
    ]
    for name, data in {
        "live": LIVE_ROWS,
        "backup": BACKUP_ROWS,
        "later": later_rows,
        "gone": LIVE_ROWS[1:],
    }.items():
        frame(spark, SCHEMA, data).write.parquet(f"{tmp_path}/{name}")

    def run_cli(command):
        return main(command.replace("@", f"{tmp_path}/").split(), spark)

    def read_output(name):
        return rows(spark.read.parquet(f"{tmp_path}/{name}"))

    assert run_cli("log --table @live --backup @backup --out @june --prove") == 0
    undo_command = "replay --log @june/log --backwards"
    assert run_cli(f"{undo_command} --table @later --out @refused") == 1
    assert read_output("refused/conflicts") == [(1, "city")]
    assert not (tmp_path / "refused" / "table").exists()
    assert run_cli(f"{undo_command} --table @later --out @forced --force") == 0
    assert read_output("forced/table") == [
        (1, "Azul", "2", 7, None),
        *BACKUP_ROWS[1:],
        later_rows[-1],
    ]
    assert run_cli(f"{undo_command} --table @gone --out @missing") == 1
    assert (1, "entity_id") in read_output("missing/conflicts")


def test_composed_logs_match_diff_of_first_and_last_snapshots(shuffling):
    rng = random.Random(1)
    texts = [None, "null", "", "1", 'é"\\\n']
    choices = [texts, texts[:2], [None, 0, 100, 2**63 - 1], [None, DST_GAP_TIMESTAMP]]
    snapshots = [
        frame(
            shuffling,
            SCHEMA,
            [(key, *map(rng.choice, choices)) for key in sampled_keys],
        )
        for sampled_keys in (
            rng.sample(range(600), size) for size in (400, 300, 0, 500, 400)
        )
    ]
    logs = [make_patches(after, before) for before, after in pairwise(snapshots)]
    composed = compose_patches(logs)
    first = snapshots[0]
    last = snapshots[-1]
    assert find_chain_breaks(logs).isEmpty()
    assert to_row_multiset(explode_patches(composed)) == to_row_multiset(
        explode_patches(make_patches(last, first))
    )
    assert to_row_multiset(apply_patches(first, composed)) == to_row_multiset(last)
    assert to_row_multiset(
        apply_patches(last, composed, backwards=True)
    ) == to_row_multiset(first)
    assert compose_patches([composed, make_patches(first, last)]).isEmpty()


def test_squash_rejects_non_consecutive_logs(spark, tables, tmp_path, capsys):
    live, backup = tables
    forward_path = f"{tmp_path}/there"
    reverse_path = f"{tmp_path}/back"
    make_patches(live, backup).write.parquet(forward_path)
    make_patches(backup, live).write.parquet(reverse_path)

    assert (
        main(
            f"squash --logs {forward_path} {forward_path} --out {tmp_path}/twice".split(),
            spark,
        )
        == 1
    )
    assert f"{tmp_path}/twice/breaks" in capsys.readouterr().err
    assert (1, "city", 1) in rows(spark.read.parquet(f"{tmp_path}/twice/breaks"))
    assert not (tmp_path / "twice" / "log").exists()

    assert (
        main(
            f"squash --logs {forward_path} {reverse_path} {forward_path} --out {tmp_path}/all".split(),
            spark,
        )
        == 0
    )
    logs = [spark.read.parquet(path) for path in (f"{tmp_path}/all/log", forward_path)]
    assert to_row_multiset(explode_patches(logs[0])) == to_row_multiset(
        explode_patches(logs[1])
    )
    assert physical_plan(compose_patches(logs)).count("Exchange") == 1


def test_bitmap_and_join_strategies_agree_on_null_and_duplicate_keys(
    outgrown, shuffling
):
    common_rows = [
        (None, "Azul", *[None] * 3),
        *[(5, "Azul", *[None] * 3)] * 2,
        (6, *[None] * 4),
    ]
    live = [
        *LIVE_ROWS,
        *LIVE_ROWS,
        *common_rows,
        (6, "Azul", *[None] * 3),
        (7, "a", None, None, None),
    ]
    backup = [*BACKUP_ROWS, *common_rows, (7, None, "a", None, None)]
    bitmap_patches, join_patches = (
        to_row_multiset(
            make_patches(frame(session, SCHEMA, live), frame(session, SCHEMA, backup))
        )
        for session in (outgrown, shuffling)
    )
    assert bitmap_patches == join_patches


def test_logging_and_squashing_shuffle_only_rows_with_matching_keys(outgrown, tmp_path):
    table = create_wide_table(outgrown, f"{tmp_path}/table", 1000)
    first = table.filter("entity_id < 800")
    second = table.withColumn("note", F.expr("if(entity_id % 200 = 0, 'edited', note)"))
    last = second.filter("entity_id BETWEEN 300 AND 998")

    def record_and_squash():
        steps = enumerate(pairwise([first, second, last]))
        logs = [
            record_changes(after, before, f"{tmp_path}/{n}")
            for n, (before, after) in steps
        ]
        return squash_logs(logs, f"{tmp_path}/all")

    log, shuffle_bytes = measure_shuffle_bytes(outgrown, record_and_squash)
    assert to_row_multiset(explode_patches(log)) == to_row_multiset(
        explode_patches(make_patches(last, first))
    )
    assert to_row_multiset(apply_patches(first, log)) == to_row_multiset(last)
    assert shuffle_bytes < 300_000
