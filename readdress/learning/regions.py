"""Predict the region, which a migration leaves empty, from city and postcode.

Each address has up to three features: its postcode text, its numeric postcode and its city. For
each feature value, the model stores the most frequent region and a confidence score. Prediction
uses the highest-confidence feature, so a well-represented city overrides one mislabelled postcode.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import ascii_digits, empty_if_missing, folded
from readdress.operators.skew import lookup_join
from readdress.sources.tables import write_table

_log = logging.getLogger(__name__)

# Constant feature shared by all addresses. Used only when no other feature is in the model.
_FALLBACK_FEATURE = "anywhere"


def train(labelled_df: DataFrame) -> DataFrame:
    """Train on addresses with a ``region_id``; return ``clue``, ``region_id``, ``confidence``."""
    localities_df = labelled_df.groupBy("city", "postcode", "region_id").count()
    counts_df = (
        localities_df.select(
            F.explode(F.array_append(_location_features(), _FALLBACK_FEATURE)).alias(
                "clue"
            ),
            "*",
        )
        .groupBy("clue", "region_id")
        .agg(F.sum("count").alias("votes"))
    )
    top_region = F.min_by("region_id", F.struct(-F.col("votes"), "region_id"))
    confidence = (F.max("votes") + 0.5) / (F.sum("votes") + 1)
    return counts_df.groupBy("clue").agg(
        top_region.alias("region_id"), confidence.alias("confidence")
    )


def predict(
    addresses: DataFrame, model_df: DataFrame, key: str = "entity_id"
) -> DataFrame:
    """Add ``predicted_region_id`` to rows with a ``key``, predicting once per (city, postcode)."""
    keyed_df = addresses.withColumn("_locality", F.struct("city", "postcode"))
    localities_df = (
        keyed_df.select("_locality").distinct().select("_locality", "_locality.*")
    )
    features_df = localities_df.select(
        "_locality", F.posexplode(_location_features()).alias("rank", "clue")
    )
    best_region = F.min_by("region_id", F.struct(-F.col("confidence"), "rank")).alias(
        "_region"
    )
    candidates_df = lookup_join(features_df, model_df, "clue", spread_by="_locality")
    regions_df = candidates_df.groupBy("_locality").agg(best_region)
    fallback = (
        model_df.filter(F.col("clue") == _FALLBACK_FEATURE).select("region_id").scalar()
    )
    return lookup_join(keyed_df, regions_df, "_locality", "left", spread_by=key).select(
        *addresses.columns, F.coalesce("_region", fallback).alias("predicted_region_id")
    )


def train_and_predict_regions(
    addresses: DataFrame, train_filter: Column, output_dir: str
) -> DataFrame:
    """Train on the labelled rows that match ``train_filter`` and predict for all other rows.

    Writes ``model``, ``predictions`` and held-out ``accuracy`` to ``output_dir``.
    """
    input_df = addresses.select("entity_id", "city", "postcode", "region_id")
    is_train = F.isnotnull("region_id") & train_filter
    model_df = write_table(train(input_df.filter(is_train)), f"{output_dir}/model")
    predictions_df = predict(input_df.filter(~is_train), model_df).drop(
        "city", "postcode"
    )
    predictions_df = write_table(predictions_df, f"{output_dir}/predictions")

    is_correct = (F.col("predicted_region_id") == F.col("region_id")).cast("double")
    accuracy_df = predictions_df.agg(
        F.count("region_id").alias("rows"), F.avg(is_correct).alias("accuracy")
    )
    _log.info(
        "held-out regions: %s",
        write_table(accuracy_df, f"{output_dir}/accuracy").first(),
    )
    is_held_out = F.isnotnull("region_id").alias("held_out")
    return predictions_df.select("entity_id", is_held_out, "predicted_region_id")


def _location_features() -> Column:
    """Build an array of features from ``city`` and ``postcode``, most specific first."""
    values = {
        "postcode": folded(empty_if_missing("postcode")),
        "number": F.ltrim(ascii_digits("postcode"), F.lit("0")),
        "city": folded(empty_if_missing("city")),
    }
    features = (
        F.when(v != "", F.concat(F.lit(f"{name}="), v)) for name, v in values.items()
    )
    return F.array_compact(F.array(*features))
