"""Queries that run each operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``), ``conversations``
(``conv_id``, ``turn``, ``role``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``). Document
queries return one row per document. Each ``_SQL`` constant is the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readdress.llm import settings
from readdress.llm.chat_format import expand_replies
from readdress.llm.decontamination import find_leaks, flag_contaminated
from readdress.llm.exact_dedup import find_duplicate_groups
from readdress.llm.prefix_trie import build_prefix_trie
from readdress.llm.quality import score_quality
from readdress.llm.reports import read_back, trie_report, whitening_report
from readdress.llm.secret_scan import BASE_SECRET_PATTERNS, scan_secrets
from readdress.llm.simhash import find_near_duplicate_groups
from readdress.llm.suffix_dedup import remove_duplicate_substrings
from readdress.llm.token_counts import Vocabulary, attribute_tokens
from readdress.llm.toxicity import fit_toxicity, score_toxicity
from readdress.llm.training import held_out
from readdress.llm.unit_dedup import remove_duplicate_units
from readdress.llm.whitening import fit_whitening, quantize
from readdress.sources.tables import read_table


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secrets, with counts of live secrets and widely copied examples.

    Each source is treated as an owner, and each (source, language) pair as a repository. Reported
    spans cover the full match, so the span of an assignment includes the variable name.
    """
    docs = read_table(spark, sf_dir, "documents")
    kinds = F.array(*map(F.lit, [*BASE_SECRET_PATTERNS, "opaque"]))

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(secrets: Column) -> Column:
        def to_sortable_span(s: Column) -> Column:
            span = F.concat_ws(":", s["kind"], s["match_start"], s["end"]).alias("span")
            return F.struct(s["match_start"], F.array_position(kinds, s["kind"]), span)

        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return scan_secrets(docs, repository=F.col("lang"), owner=F.col("source")).select(
        "doc_id",
        *(
            _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in BASE_SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_secrets("kind", *BASE_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        *(
            _array_size(filter_secrets("verdict", name)).alias(f"n_{name}")
            for name in ("live", "example")
        ),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and summarize the result for each document."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), settings.REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens in total, in the title and body, and per sentence."""

    def sum_section_tokens(name: str) -> Column:
        counts = F.filter("sections", lambda section: section["name"] == name)["tokens"]
        return (
            F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x)
            .cast("long")
            .alias(f"{name}_tokens")
        )

    token_counts = attribute_tokens(
        read_table(spark, sf_dir, "documents"), Vocabulary()
    )
    return token_counts.select(
        "doc_id",
        "n_tokens",
        sum_section_tokens("title"),
        sum_section_tokens("body"),
        "n_crossing",
        "sections",
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    groups = find_duplicate_groups(
        read_table(spark, sf_dir, "documents"), **settings.EXACT_COPIES
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


EXACT_DEDUP_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents WHERE doc_id IS NOT NULL)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY text)
"""


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), **settings.NEAR_COPIES
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = settings.build_mix_plan(read_table(spark, sf_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = (F.col("score") >= settings.GOOD_ENOUGH).cast("int").alias("predicted")
    scored = score_quality(docs, settings.train_quality_model(spark, sf_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def toxicity_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity, from 0 (harmless) to 3."""
    docs = read_table(spark, sf_dir, "documents")
    labels = settings.load_training_labels(spark, sf_dir)
    model = fit_toxicity(docs, labels, refine_at=settings.SEVERITY_STEPS)
    return score_toxicity(docs, model).select(
        "doc_id",
        (F.col("grade") > 0).alias("toxic"),
        "expected_severity",
        "score",
        "grade",
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and 50-word passages, and report the removed spans.

    A code point in both a duplicate line and a duplicate passage counts toward both totals, but
    only once in ``n_removed``.
    """
    docs = read_table(spark, sf_dir, "documents")
    spans = F.transform(
        "removed", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return remove_duplicate_units(docs, settings.REPEAT_UNITS).select(
        "doc_id",
        _array_size(F.col("repeats")).alias("n_repeated_lines"),
        _array_size(F.col("passages")).alias("n_repeated_passages"),
        _total_span_length("removed").alias("n_removed"),
        _total_span_length("repeats").alias("n_removed_in_lines"),
        _total_span_length("passages").alias("n_removed_in_passages"),
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and minimum edit distance."""
    docs = read_table(spark, sf_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"), **settings.LEAKS)
    return flag_contaminated(docs, leaks).select(
        "doc_id",
        "contaminated",
        _array_size(F.col("leaks")).alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each conversation prefix and the number of tokens that sharing it would save."""
    return trie_report(build_prefix_trie(read_table(spark, sf_dir, "conversations")))


def chat_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one training example per reply and return a round-trip summary per conversation."""
    return expand_replies(
        read_table(spark, sf_dir, "conversations"), per_conversation=read_back
    )


CHAT_EXAMPLES_SQL = r"""
WITH said AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL),
sized AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) AS nth,
           role || chr(10) || text || chr(10) AS lines,
           length('<|im_start|><|im_end|>' || lines) + len(regexp_extract_all(role, '\n'))
               + len(regexp_extract_all(lines, '\\|<\|(im_start|im_end|endoftext)\|>')) AS chars
    FROM said),
turns AS (
    SELECT *, if(role = 'assistant', text, '') AS reply,
           sum(chars) OVER (PARTITION BY conv_id ORDER BY nth) AS chars_so_far,
           role = 'assistant' OR nth = count(*) OVER (PARTITION BY conv_id) AS ends_example
    FROM sized)
SELECT conv_id, count(*) AS n_turns, sha256(string_agg(lines, '' ORDER BY nth)) AS turns_sha256,
       sum(length(reply))::BIGINT AS loss_chars,
       sha256(string_agg(reply, '' ORDER BY nth)) AS loss_sha256,
       (sum(chars_so_far) FILTER (ends_example))::BIGINT AS formatted_chars,
       count(*) FILTER (ends_example) AS n_examples
FROM turns GROUP BY conv_id
"""


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the whitened coordinates of each valid embedding on the top principal components."""
    vectors = quantize(read_table(spark, sf_dir, "embeddings"), settings.GRID_SCALE)
    return whitening_report(vectors, fit_whitening(vectors, settings.COMPONENTS))


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")


def _total_span_length(spans: str) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
