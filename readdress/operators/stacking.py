"""Union DataFrames that share a schema, labeling each row with its source."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, prepending ``label_col`` with each DataFrame's mapping key."""
    labeled_dfs = (
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
