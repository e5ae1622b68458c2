"""Read and write a scope as human-editable text files: a header line, then one line of ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.errors import BadInput
from readdress.functions import parse_id
from readdress.schema import BOM, ID_LIST_HEADER
from readdress.sources.listing import list_files
from readdress.sources.scratch import materialize

_IDS_PER_FILE = 500_000


def write_id_list(scope: DataFrame, path: str) -> None:
    """Write the scope's distinct non-null ids to the new directory ``path``, sharded as needed."""
    ids = scope.select("entity_id").dropna()
    num_files = ids.count() // _IDS_PER_FILE + 1
    id_list = F.expr(
        "listagg(string(entity_id), ', ') WITHIN GROUP (ORDER BY entity_id)"
    )
    ids_by_file = ids.distinct().groupBy(
        F.pmod(F.xxhash64("entity_id"), F.lit(num_files)).alias("id")
    )
    (
        scope.sparkSession.range(num_files)
        .join(ids_by_file.agg(id_list.alias("ids")), "id", "left")
        .repartitionByRange(num_files, "id")
        .select(F.concat_ws("", F.lit(f"{BOM}{ID_LIST_HEADER}\n"), "ids", F.lit("\n")))
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct ids from the file or directory ``path``, raising on any invalid token.

    Commas serve as the record separator, so even a single very long line is read in parallel.
    """
    num_files = list_files(spark, path).count()
    chunks = spark.read.text(path, lineSep=",", recursiveFileLookup=True)
    if not num_files or num_files != len(chunks.inputFiles()):
        raise BadInput(
            f"{path} has no id list, or one whose name begins with '_' or '.'"
        )

    text = F.replace(F.replace("value", F.lit(BOM)), F.lit(ID_LIST_HEADER))
    tokens = chunks.select(F.explode(F.split(text, r"\s+")).alias("word")).filter(
        "word != ''"
    )
    parsed = tokens.withColumn("entity_id", parse_id("word"))
    invalid_token = F.when(F.isnull("entity_id"), F.col("word")).alias("stray")
    ids = materialize(parsed.select("entity_id", invalid_token).distinct())
    if invalid_row := ids.filter(F.isnotnull("stray")).first():
        raise BadInput(f"{path} holds {invalid_row.stray!r}, which is not an id")
    return ids.drop("stray")
