"""Represent table changes as a log of JSON patches that can be applied or reverted.

A patch contains only the changed columns, each with its old and new value:
``{"city":{"old":"Azul","new":null}}``. A column that became null is included; one that stayed null
is not. A missing row is treated as all nulls, including its key. Timestamps keep microsecond
precision and no time zone is added. Supports numeric, string, boolean, date and timestamp columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from readdress.functions import differs
from readdress.operators.bitmaps import KeyBitmap
from readdress.operators.diff import find_differing_pairs
from readdress.operators.stacking import union_with_label

_OLD, _NEW = "old", "new"
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def make_patches(
    current: DataFrame, backup: DataFrame, key: str = "entity_id"
) -> DataFrame:
    """Return the ``action`` and ``patch`` from ``backup`` to ``current`` per changed ``key``."""

    def column_diff(name: str) -> Column:
        old = F.col("saved")[name]
        new = F.col("live")[name]
        return F.when(
            differs(old, new), F.create_map(F.lit(_OLD), old, F.lit(_NEW), new)
        )

    changes = F.struct(*(column_diff(name).alias(name) for name in current.columns))
    action = (
        F.when(F.isnull("saved"), "insert")
        .when(F.isnull("live"), "delete")
        .otherwise("update")
    )
    patch = F.to_json(changes, _JSON_OPTIONS).alias("patch")
    return find_differing_pairs(current, backup, key).select(
        key, action.alias("action"), patch
    )


def apply_patches(
    df: DataFrame, log: DataFrame, key: str = "entity_id", *, backwards: bool = False
) -> DataFrame:
    """Apply the patches in ``log`` to ``df``, or revert them if ``backwards`` is set.

    Unpatched cells are left unchanged, so later edits to them survive a rollback.
    """
    target_side = _OLD if backwards else _NEW
    patched_cols = (
        F.when(_is_patched(field), _value(field, target_side))
        .otherwise(_row_value(field))
        .alias(field.name)
        for field in df.schema
    )
    return (
        _join_patches(df, log, key, "full")
        .select(*patched_cols)
        .filter(F.isnotnull(key))
    )


def patch_conflicts(
    df: DataFrame, log: DataFrame, key: str = "entity_id", *, backwards: bool = False
) -> DataFrame:
    """Return ``key`` and ``column_name`` for cells that differ from the value a patch expects.

    An update to a missing row is reported as a conflict on the key column.
    """
    expected_side = _NEW if backwards else _OLD

    def conflicting_column(field: StructField) -> Column:
        is_missing_key = _row_value(field).isNull() & F.lit(field.name == key)
        is_mismatch = differs(_row_value(field), _value(field, expected_side))
        return F.when(
            F.when(_is_patched(field), is_mismatch).otherwise(is_missing_key),
            field.name,
        )

    column_names = F.explode(F.array(*map(conflicting_column, df.schema))).alias(
        "column_name"
    )
    return _join_patches(df, log, key, "right").select(key, column_names).dropna()


def explode_patches(log: DataFrame, key: str = "entity_id") -> DataFrame:
    """Return one row per changed cell: ``column_name``, ``action`` and both values as strings."""
    changes = F.from_json(
        "patch", f"map<string, struct<{_OLD}: string, {_NEW}: string>>"
    )
    return log.select(
        key, "action", F.explode(changes).alias("column_name", "cell")
    ).select(
        key,
        "column_name",
        "action",
        *(F.col("cell")[side].alias(f"{side}_value") for side in (_OLD, _NEW)),
    )


def compose_patches(logs: Sequence[DataFrame], key: str = "entity_id") -> DataFrame:
    """Compose sequential ``logs`` into one equivalent log without reading the table.

    Each cell keeps its first old value and last new value, and is dropped if they are equal. An
    insert followed by a delete cancels out. A delete followed by an insert becomes an update.
    """
    endpoint_aggs = F.min_by(_OLD, "step").alias(_OLD), F.max_by(_NEW, "step").alias(
        _NEW
    )
    changes = (
        _cell_history(logs, key)
        .groupBy(key, "column_name")
        .agg(*endpoint_aggs)
        .filter(differs(_OLD, _NEW))
    )
    value_pair = F.struct(*(F.parse_json(side).alias(side) for side in (_OLD, _NEW)))
    entries = F.sort_array(
        F.collect_list(F.struct("column_name", F.to_json(value_pair)))
    )
    patch = F.transform_values(
        F.map_from_entries(entries), lambda _, cell: F.parse_json(cell)
    )
    key_action = F.when(F.col(_OLD) == "null", "insert").otherwise("delete")
    action = F.coalesce(
        F.max(F.when(F.col("column_name") == key, key_action)), F.lit("update")
    )
    return changes.groupBy(key).agg(
        action.alias("action"), F.to_json(patch).alias("patch")
    )


def find_chain_breaks(logs: Sequence[DataFrame], key: str = "entity_id") -> DataFrame:
    """Find cells whose old value differs from the new value of their previous patch.

    Returns ``key``, ``column_name`` and the zero-based ``step``. A break indicates a missing,
    duplicated or out-of-order log.
    """
    previous_value = F.lag(_NEW).over(
        Window.partitionBy(key, "column_name").orderBy("step")
    )
    history = _cell_history(logs, key).withColumn(
        "is_break", previous_value != F.col(_OLD)
    )
    return history.filter("is_break").select(key, "column_name", "step")


def split_singleton_patches(
    logs: Sequence[DataFrame], key: str = "entity_id"
) -> tuple[list[DataFrame], DataFrame]:
    """Return the logs that still need composing and validating, and the singleton patches.

    A key with only one patch needs no composition and cannot break a chain, so it can skip the
    shuffle. If no bitmap can be built for the repeated keys, splitting would cost as much as that
    shuffle, so the logs are returned unchanged.
    """
    patches = _union_logs(logs).select(key, "action", "patch")
    repeated_keys = KeyBitmap.of(patches.groupBy(key).count().filter("count > 1"), key)
    if not repeated_keys:
        return list(logs), patches.limit(0)
    chained_logs = [
        repeated_keys.select(log).union(log.filter(F.isnull(key))) for log in logs
    ]
    return chained_logs, repeated_keys.delete(patches.filter(F.isnotnull(key)))


def _union_logs(logs: Sequence[DataFrame]) -> DataFrame:
    if not logs:
        raise ValueError("at least one log is needed")
    return union_with_label("step", dict(enumerate(logs)))


def _cell_history(logs: Sequence[DataFrame], key: str) -> DataFrame:
    """Explode all logs into cell changes with JSON values. Assumes one patch per key and ``step``.

    Patches are shuffled once before exploding, and later groupings by ``key`` reuse that shuffle.
    """
    patches = _union_logs(logs).repartition(key)
    changes = F.explode(F.parse_json("patch").cast("map<string, variant>"))
    value_cols = (
        F.to_json(F.variant_get("cell", f"$.{s}", "variant")).alias(s)
        for s in (_OLD, _NEW)
    )
    exploded = patches.select(key, "step", changes.alias("column_name", "cell"))
    return exploded.select(key, "step", "column_name", *value_cols)


def _join_patches(df: DataFrame, log: DataFrame, key: str, how: str) -> DataFrame:
    """Join each ``row`` struct to its ``patch``, parsing the patch once for all columns."""
    patches = log.select(key, F.parse_json("patch").alias("patch"))
    return df.select(key, F.struct("*").alias("row")).join(patches, key, how)


def _row_value(field: StructField) -> Column:
    return F.col("row")[field.name]


def _is_patched(field: StructField) -> Column:
    return F.variant_get("patch", f'$["{field.name}"]', "variant").isNotNull()


def _value(field: StructField, side: str) -> Column:
    return F.variant_get(
        "patch", f'$["{field.name}"].{side}', field.dataType.simpleString()
    )
