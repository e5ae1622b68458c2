"""Compare row counts across tables for multiple grouping sets in one pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import any_of
from readdress.operators.stacking import union_with_label


def rollup_levels(
    names: Sequence[str], columns: Sequence[str]
) -> dict[str, Sequence[str]]:
    """Map level ``names`` to successive prefixes of ``columns``, starting with the grand total."""
    return {name: columns[:depth] for depth, name in enumerate(names)}


def counts_by_level(
    tables: Mapping[str, DataFrame], levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count rows per ``level`` and group found in any table, with one count column per table.

    Each level lists its grouping columns; the other columns are null in its rows. Nulls in the data
    form their own group, which only ``level`` distinguishes from a subtotal. A level with no
    columns always yields one grand total row, even if all tables are empty.

    Rows are aggregated once at the finest grain, and only those counts are expanded per level.
    """
    columns = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )
    if not columns or len({frozenset(level) for level in levels.values()}) < len(
        levels
    ):
        raise ValueError(
            "the levels must differ, and one of them must group by a column"
        )
    union_df = union_with_label(
        "_table", {name: df.select(columns) for name, df in tables.items()}
    )
    count_exprs = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    zero_counts = union_df.limit(0).agg(*count_exprs)
    base_counts = (
        union_df.groupBy(columns)
        .agg(*count_exprs)
        .unionByName(zero_counts, allowMissingColumns=True)
    )

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in level
        )

    level_conditions = {
        name: F.col("_grouping") == grouping_id(level) for name, level in levels.items()
    }
    is_grand_total = F.col("_grouping") == grouping_id([])
    label = F.coalesce(
        *(F.when(condition, name) for name, condition in level_conditions.items())
    )
    return (
        base_counts.groupingSets([list(level) for level in levels.values()], *columns)
        .agg(
            F.grouping_id().alias("_grouping"),
            *(F.sum(name).alias(name) for name in tables)
        )
        .filter(is_grand_total | any_of(F.col(name) > 0 for name in tables))
        .select(label.alias("level"), *columns, *tables)
    )
