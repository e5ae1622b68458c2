"""Production settings shared by the queries and the pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from readdress.llm.mixing import plan_mix, assign_cyclic_weights
from readdress.llm.quality import QualityModel, fit_quality
from readdress.llm.training import held_out
from readdress.llm.unit_dedup import LINE_SEPARATOR, UnitConfig
from readdress.sources.tables import read_table

GOOD_ENOUGH = 0.7
EXACT_COPIES = {"fold_case": True, "keep_largest": True}
NEAR_COPIES = {"shingle_words": 4, "max_distance": 4}
LEAKS = {"edit_rate": 0.1, "recall": 0.99}
REPEAT_BYTES = 200
REPEAT_UNITS = UnitConfig(LINE_SEPARATOR, passage_words=50)
GRID_SCALE = 1024
COMPONENTS = 8

# Abusive word count thresholds that raise a toxic document from mild to moderate, then to severe.
SEVERITY_STEPS = (3, 6)


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels in ``folder``, excluding the held-out fold."""
    return read_table(spark, folder, "labels").filter(~held_out())


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the documents and training labels in ``folder``."""
    return fit_quality(
        read_table(spark, folder, "documents"), load_training_labels(spark, folder)
    )


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights (5, 2, 1), a 150% word budget and at most two epochs."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )
