"""Match feed rows to a customer's existing addresses with a model trained on manual reviews.

Each address pair is encoded as a few small integer features and scored by logistic regression.
Identical feature vectors are aggregated into weighted rows before training, so the optimizer
iterates over a table whose size does not depend on the number of reviews.
"""

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.functions import ascii_digits, empty_if_missing
from readdress.operators.skew import lookup_join
from readdress.schema import LOCATION_COLUMNS
from readdress.sources.scratch import materialize
from readdress.sources.tables import write_table

_log = logging.getLogger(__name__)

# Spanish accented letters and their ASCII equivalents.
_ACCENTED = "áéíóúüñ"
_UNACCENTED = "aeiouun"

# Street types and their abbreviations. People often omit them, so they are stripped from the
# street name.
_STREET_TYPES = ("avenida", "boulevard", "bulevar", "calle", "camino", "pasaje")
_STREET_TYPE_ABBREVIATIONS = ("av", "avda", "bv", "c", "cno", "pje")

# Number of steps used to discretize the street edit-distance and word-overlap ratios.
_RATIO_BINS = 4

# Edit distance cap. Names at or beyond this distance are considered different.
_MAX_DISTANCE = 4

# Minimum score for a pair to count as a match.
_MATCH_THRESHOLD = 0.5


def _edits(field: str) -> str:
    distance = f"levenshtein(new.{field}, old.{field}, {_MAX_DISTANCE - 1})"
    return f"if(new.{field} = '' OR old.{field} = '', 0, coalesce(nullif({distance}, -1), {_MAX_DISTANCE}))"


def _mismatch_sql(field: str) -> str:
    return f"new.{field} != old.{field} AND new.{field} != '' AND old.{field} != ''"


def _binned_ratio_sql(numerator: str, denominator: str) -> str:
    return f"if(new.street = '' OR old.street = '', 0, round({_RATIO_BINS} * {numerator} / {denominator}))"


FEATURES = {
    "street_missing": "new.street = '' OR old.street = ''",
    "street_edits": _binned_ratio_sql(
        "levenshtein(new.street, old.street)",
        "greatest(length(new.street), length(old.street))",
    ),
    "shared_words": _binned_ratio_sql(
        "size(array_intersect(new.words, old.words))",
        "least(size(new.words), size(old.words))",
    ),
    "street_equal": "new.street = old.street AND new.street != ''",
    "name_edits": _edits("name"),
    "name_far": f"{_edits('name')} = {_MAX_DISTANCE}",
    "house_conflict": _mismatch_sql("house"),
    "numbers_differ": "new.numbers != old.numbers AND new.street != '' AND old.street != ''",
    "city_far": f"{_edits('city')} = {_MAX_DISTANCE}",
    "postcode_equal": "new.postcode = old.postcode AND new.postcode != ''",
    "postcode_conflict": _mismatch_sql("postcode"),
}


def add_pair_features(
    pairs_df: DataFrame, feed_df: DataFrame, addresses: DataFrame, key: str
) -> DataFrame:
    """Add ``FEATURES`` to (``src_order``, ``address_entity_id``) pairs where both records exist.

    ``key`` identifies a pair. A feed row or address may appear in any number of pairs.
    """
    location = F.struct(*LOCATION_COLUMNS)
    new_df = feed_df.select("src_order", location.alias("new"))
    old_df = addresses.select(
        F.col("entity_id").alias("address_entity_id"), location.alias("old")
    )
    joined_df = lookup_join(pairs_df, new_df, "src_order", spread_by=key)
    joined_df = lookup_join(joined_df, old_df, "address_entity_id", spread_by=key)
    return _compute_features(_parse_address(_parse_address(joined_df, "new"), "old"))


def train(labelled_df: DataFrame) -> DataFrame:
    """Train on pair features with a 0/1 ``same_place`` label and return one row of weights."""
    # The discrete features bound the row count. A fixed order makes the fit bitwise reproducible.
    counts_df = labelled_df.groupBy("same_place", *FEATURES).count()
    train_df = materialize(
        counts_df.coalesce(1).sortWithinPartitions(counts_df.columns)
    )
    label_counts = dict(train_df.groupBy("same_place").sum("count").collect())
    if len(label_counts) == 2:
        vectors_df = train_df.withColumn(
            "features", array_to_vector(F.array(*FEATURES))
        )
        lr_model = LogisticRegression(
            labelCol="same_place", weightCol="count", regParam=1e-3, tol=1e-4
        ).fit(vectors_df)
        intercept = lr_model.intercept
        weights = lr_model.coefficients.toArray().tolist()
    else:
        intercept = math.log(
            (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
        )
        weights = [0.0] * len(FEATURES)
    weights_by_name = dict(zip(FEATURES, weights), intercept=intercept)
    one_row_df = labelled_df.sparkSession.range(1, numPartitions=1)
    return one_row_df.select(
        *(F.lit(weight).alias(name) for name, weight in weights_by_name.items())
    )


def score(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the match probability ``score`` and the ``predicted_same`` flag to each pair."""
    weights = model_df.first()
    terms = " + ".join(f"{weights[name]!r}D * {name}" for name in FEATURES)
    probability = F.expr(f"1 / (1 + exp(-({weights.intercept!r}D + {terms})))")
    return features_df.withColumns(
        {"score": probability, "predicted_same": probability >= _MATCH_THRESHOLD}
    )


def train_and_score_pairs(
    reviews_df: DataFrame,
    feed_df: DataFrame,
    addresses: DataFrame,
    train_filter: Column,
    output_dir: str,
) -> DataFrame:
    """Train on the labelled reviews that match ``train_filter`` and score all other reviews.

    Writes the ``model`` and its held-out ``quality`` metrics to ``output_dir``.
    """
    features_df = materialize(
        add_pair_features(reviews_df, feed_df, addresses, "review_id")
    )
    is_labelled = F.coalesce(F.col("same_place").isin(0, 1), F.lit(False))
    is_train = is_labelled & train_filter
    model_df = write_table(train(features_df.filter(is_train)), f"{output_dir}/model")
    scored_df = score(features_df.filter(~is_train), model_df).withColumn(
        "held_out", is_labelled
    )

    actual = F.col("same_place") == 1
    predicted = F.col("predicted_same")
    true_positives = F.count_if(actual & predicted)
    metrics_df = scored_df.filter("held_out").agg(
        F.count("*").alias("rows"),
        F.avg((actual == predicted).cast("double")).alias("accuracy"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(actual)).alias("recall"),
    )
    _log.info(
        "held-out reviews: %s", write_table(metrics_df, f"{output_dir}/quality").first()
    )
    return scored_df.select("review_id", "held_out", "score", "predicted_same")


def match_existing_addresses(
    accepted_df: DataFrame, addresses: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Return the customer's best-matching existing address, if any, for each accepted feed row.

    Each customer has one accepted row, so each address is scored at most once. Ties are broken by
    the lowest ``entity_id`` (the oldest address).
    """
    location = F.struct(*LOCATION_COLUMNS)
    new_df = _parse_address(
        accepted_df.select("customer_id", "src_order", location.alias("new")), "new"
    )
    old_df = addresses.select(
        "entity_id", F.col("parent_id").alias("customer_id"), location.alias("old")
    )
    best_match_id = F.min_by("entity_id", F.struct(-F.col("score"), "entity_id"))
    pairs_df = _parse_address(lookup_join(old_df, new_df, "customer_id"), "old")
    return (
        score(_compute_features(pairs_df), model_df)
        .groupBy("customer_id", "src_order")
        .agg(best_match_id.alias("address_entity_id"), F.max("score").alias("score"))
        .filter(F.col("score") >= _MATCH_THRESHOLD)
    )


def _compute_features(pairs_df: DataFrame) -> DataFrame:
    """Replace the parsed ``new`` and ``old`` address structs with the ``FEATURES`` columns."""
    feature_exprs = (f"int({expr}) AS {name}" for name, expr in FEATURES.items())
    return pairs_df.selectExpr("*", *feature_exprs).drop("new", "old")


def _parse_address(df: DataFrame, address_col: str) -> DataFrame:
    """Parse an address struct into normalized components for comparison.

    The street name is the text before the house number, or after it if the number comes first. A
    leading street type is removed, even if misspelled.
    """
    first_token = "substring_index(_name, ' ', 1)"
    is_street_type = " OR ".join(
        [
            f"{first_token} IN {_STREET_TYPE_ABBREVIATIONS}",
            *(f"levenshtein({first_token}, '{t}', 2) >= 0" for t in _STREET_TYPES),
        ]
    )
    street_name = F.expr(
        f"if({is_street_type}, substr(_name, instr(_name, ' ') + 1), _name)"
    )
    numbers = F.regexp_extract_all("_street", F.lit(r"([0-9]+\p{L}?)"))
    components = F.struct(
        F.col("_street").alias("street"),
        F.array_distinct(F.split("_street", " ")).alias("words"),
        street_name.alias("name"),
        F.regexp_extract("_street", "([0-9]+)", 1).alias("house"),
        F.array_join(numbers, " ").alias("numbers"),
        _normalize_text(f"{address_col}.city").alias("city"),
        F.ltrim(
            ascii_digits(empty_if_missing(f"{address_col}.postcode")), F.lit("0")
        ).alias("postcode"),
    )
    return (
        df.withColumn("_street", _normalize_text(f"{address_col}.street"))
        .withColumn("_name", F.trim(F.regexp_extract("_street", r"\p{L}[^0-9]*", 0)))
        .withColumn(address_col, components)
        .drop("_street", "_name")
    )


def _normalize_text(column: str) -> Column:
    """Normalize text to lowercase, unaccented alphanumeric tokens separated by single spaces."""
    unaccented = F.translate(F.lower(empty_if_missing(column)), _ACCENTED, _UNACCENTED)
    normalized = F.trim(
        F.regexp_replace(
            F.regexp_replace(unaccented, r"\p{M}", ""), r"[^\p{L}0-9]+", " "
        )
    )
    return F.regexp_replace(normalized, r"\Anull\z", "")
