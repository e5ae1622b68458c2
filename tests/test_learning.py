"""Evaluate models against rule-based baselines on held-out data and check for label leakage."""

from collections import Counter, defaultdict
from statistics import mean

from pyspark.sql import functions as F

from readdress.learning import same_place
from readdress.learning.regions import train_and_predict_regions
from readdress.learning.same_place import train_and_score_pairs
from readdress.operators.feed import accepted_rows
from readdress.queries import analysis
from readdress.schema import ADDRESSES, CUSTOMERS, FEED, REVIEWS
from readdress.sources.tables import read_table, read_tables
from tests.support import frame, keys, records, rows


def test_region_accuracy_meets_exact_lookup_baseline(spark, larger_tables):
    addresses = records(larger_tables, ADDRESSES)
    labelled = [row for row in addresses if row["region_id"] is not None]
    held_out = [row for row in labelled if row["entity_id"] % 5 == 0]
    region_counts = defaultdict(Counter)

    def extract_features(row):
        return [
            (name, row[name]) for name in ("postcode", "city") if row[name] is not None
        ] + [()]

    for row in labelled:
        for feature in extract_features(row) if row["entity_id"] % 5 else []:
            region_counts[feature][row["region_id"]] += 1

    def predict_baseline(row):
        counts = next(
            region_counts[feature]
            for feature in extract_features(row)
            if region_counts[feature]
        )
        return min(counts, key=lambda region: (-counts[region], region))

    result = rows(analysis.predict_region(spark, larger_tables))
    predictions = {key: region for key, _, region in result}
    assert len(result) == len(addresses) - len(labelled) + len(held_out)
    assert {key for key, is_held_out, _ in result if is_held_out} == {
        row["entity_id"] for row in held_out
    }
    assert set(predictions.values()) <= set(region_counts[()])
    accuracy = mean(
        predictions[row["entity_id"]] == row["region_id"] for row in held_out
    )
    assert accuracy >= mean(
        predict_baseline(row) == row["region_id"] for row in held_out
    )


def test_region_prediction_falls_back_from_strongest_feature_to_majority_class(
    spark, tmp_path
):
    train_rows = [("Azul", "7300", 1)] * 6 + [("Azul", "7301", 9), ("Salta", "0400", 2)]
    test_rows = [
        (" AZUL", "7301", 5),
        (None, "CP 400", 5),
        ("salta", "NULL", None),
        (None, None, 5),
    ]
    addresses = frame(
        spark,
        "entity_id bigint, city string, postcode string, region_id int",
        [(key, *row) for key, row in enumerate(test_rows + train_rows)],
    )
    predictions = train_and_predict_regions(
        addresses, F.col("entity_id") >= len(test_rows), str(tmp_path)
    )
    assert rows(predictions) == [
        (0, True, 1),
        (1, True, 2),
        (2, False, 2),
        (3, True, 1),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/accuracy")) == [(3, 0.0)]


def test_region_predictions_are_null_without_training_data(addresses, tmp_path):
    predictions = train_and_predict_regions(addresses, F.lit(True), str(tmp_path))
    assert {row[1:] for row in rows(predictions)} == {(False, None)}


def test_address_match_model_is_accurate_on_held_out_reviews(spark, larger_tables):
    labels = {
        row["review_id"]: row["same_place"] for row in records(larger_tables, REVIEWS)
    }
    result = rows(analysis.learn_same_address(spark, larger_tables))
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5)
        for _, _, score, is_match in result
    )
    assert all(
        is_held_out == (labels[key] is not None) for key, is_held_out, *_ in result
    )
    correct = [
        is_match == labels[key]
        for key, is_held_out, _, is_match in result
        if is_held_out
    ]
    assert len(correct) >= 100 and mean(correct) >= 0.95


def test_held_out_labels_do_not_influence_scores(spark, awkward_tables, tmp_path):
    reviews, *source_dfs = read_tables(spark, awkward_tables, REVIEWS, FEED, ADDRESSES)
    is_training = F.col("review_id") < 60
    label = F.when(is_training, F.col("same_place")).otherwise(1 - F.col("same_place"))
    variants = {"true": reviews, "flipped": reviews.withColumn("same_place", label)}
    scores = [
        rows(
            train_and_score_pairs(df, *source_dfs, is_training, str(tmp_path / name)),
            "review_id",
            "score",
        )
        for name, df in variants.items()
    ]
    assert scores[0] == scores[1] != []


def test_training_succeeds_with_single_class_labels(spark, awkward_tables, tmp_path):
    reviews = read_table(spark, awkward_tables, REVIEWS).withColumn(
        "same_place", F.lit(0)
    )
    source_dfs = read_tables(spark, awkward_tables, FEED, ADDRESSES)
    scored_df = train_and_score_pairs(
        reviews, *source_dfs, F.col("review_id") < 60, str(tmp_path)
    )
    assert set(rows(scored_df, "predicted_same")) == {(False,)}
    metrics_df = spark.read.parquet(f"{tmp_path}/quality")
    assert rows(metrics_df, "accuracy", "precision", "recall") == [(1.0, None, None)]


def test_predicted_feed_regions_agree_with_matching_addresses(spark, larger_tables):
    region_by_id = {
        row["entity_id"]: row["region_id"] for row in records(larger_tables, ADDRESSES)
    }
    result = analysis.predict_feed_regions(spark, larger_tables)
    predictions = dict(rows(result, "src_order", "predicted_region_id"))
    accepted_df = accepted_rows(*read_tables(spark, larger_tables, FEED, CUSTOMERS))
    assert keys(result, "src_order") == keys(accepted_df, "src_order")
    correct = [
        predictions[row["src_order"]] == region_by_id[row["address_entity_id"]]
        for row in records(larger_tables, REVIEWS)
        if row["same_place"] == 1
        and row["src_order"] in predictions
        and region_by_id.get(row["address_entity_id"]) is not None
    ]
    assert len(correct) >= 50 and mean(correct) >= 0.9


def test_matches_held_out_feed_rows_to_existing_addresses(spark, larger_tables):
    tables = read_tables(spark, larger_tables, REVIEWS, FEED, CUSTOMERS, ADDRESSES)
    reviews, feed, customers, addresses = tables
    train_df = reviews.filter("same_place IN (0, 1) AND src_order % 2 = 0")
    model = same_place.train(
        same_place.add_pair_features(train_df, feed, addresses, "review_id")
    )
    accepted_df = accepted_rows(feed, customers)
    matches_df = same_place.match_existing_addresses(accepted_df, addresses, model)
    matched_ids = dict(rows(matches_df, "src_order", "address_entity_id"))

    held_out_df = reviews.filter("src_order % 2 = 1").join(
        accepted_df, "src_order", "left_semi"
    )
    labelled = rows(held_out_df, "same_place", "src_order", "address_entity_id")
    recalled = [
        src_order in matched_ids for label, src_order, _ in labelled if label == 1
    ]
    false_positives = [
        matched_ids.get(src_order) == key
        for label, src_order, key in labelled
        if label == 0
    ]
    assert len(recalled) >= 50 and mean(recalled) >= 0.9
    assert len(false_positives) >= 50 and mean(false_positives) <= 0.05


def test_street_matching_uses_all_tokens(spark, larger_tables):
    reviews, *source_dfs = read_tables(spark, larger_tables, REVIEWS, FEED, ADDRESSES)
    train_df = reviews.filter("same_place IN (0, 1)")
    model = same_place.train(
        same_place.add_pair_features(train_df, *source_dfs, "review_id")
    )

    streets = {
        "Calle Rivadavia Norte 120": False,
        "Avenida Rivadavia Norte 120": False,
        "Avenida Belgrano Sudeste 120": False,
        "Av. Belgarno Norte 120": True,
        "belgrano norte 120": True,
    }
    location_columns = {"city": F.lit("Azul"), "postcode": F.lit("7300")}
    feed = frame(spark, "src_order int, street string", enumerate(streets)).withColumns(
        location_columns
    )
    existing_df = frame(
        spark, "entity_id int, street string", [(1, "Avenida Belgrano Norte 120")]
    )
    existing_df = existing_df.withColumns(location_columns)
    pairs = feed.select("src_order", F.lit(1).alias("address_entity_id"))
    scored_df = same_place.score(
        same_place.add_pair_features(pairs, feed, existing_df, "src_order"), model
    )
    assert rows(scored_df, "src_order", "predicted_same") == list(
        enumerate(streets.values())
    )
