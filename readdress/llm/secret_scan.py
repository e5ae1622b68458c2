"""Detect credentials and classify them by the number of owners and repositories they appear in.

A key shared by many unrelated owners is treated as a documentation example. A high-entropy key with
a single owner may be live. Candidate values are only shuffled or stored as hashes.
"""

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.llm.arrays import map_slices
from readdress.llm.corpus import stage, texts
from readdress.operators.skew import lookup_join

# Secret kinds that are always reported: kind -> (regex capturing the value, minimum value length).
BASE_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Long tokens of unknown format, reported only if they look random and are not widely copied.
_OPAQUE_TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_CANDIDATE_PATTERN = "|".join(
    [*(pattern for pattern, _ in BASE_SECRET_PATTERNS.values()), _OPAQUE_TOKEN_PATTERN]
)

# Keywords and character sequences that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your|xxxx|123456"
)

_CANDIDATE_FIELDS = "start: int, end: int, kind: string, match_start: int, sha256: string, looks_live: boolean"
_SECRET_FIELDS = (
    "start: int, end: int, kind: string, sha256: string, "
    "repositories: bigint, owners: bigint, verdict: string, match_start: int"
)


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    *,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array, sorted by position, for every document.

    Each secret has ``start`` and ``end`` offsets in code points, a ``kind``, the ``sha256`` of its
    value, distinct counts of ``repositories`` and ``owners`` with that value, and a ``verdict``:

    - ``example``: the counts reach both ``example_owners`` and ``example_repositories``;
    - ``placeholder``: otherwise, if it does not look random;
    - ``live``: otherwise, if it has a single owner;
    - ``shared``: anything else, such as a key that leaked into a fork.

    ``start`` and ``end`` span only the value. ``match_start`` is the offset of the full match: the
    variable name for an assignment such as ``token = ...``, and ``start`` for the other kinds.

    Null owners count as one owner, and an owner's null repositories as one repository. Duplicate
    rows get the same result and do not affect the counts. Null or empty texts have no secrets, and
    long texts are not truncated. Rows with a null id are dropped, other columns are ignored, and
    empty input produces empty output.
    """
    ownership_cols = [
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
    ]
    schema = f"doc_id long, repository string, owner string, found array<struct<{_CANDIDATE_FIELDS}>>"
    scanned = stage(
        map_slices(texts(docs, *ownership_cols), _scan_batch, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    candidates = scanned.select(
        "row", "doc_id", "repository", "owner", F.inline("found")
    )

    is_example = (F.col("owners") >= example_owners) & (
        F.col("repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("owners") == 1, "live")
        .otherwise("shared")
    )
    secret = F.struct(
        "start",
        "end",
        "kind",
        "sha256",
        "repositories",
        "owners",
        "verdict",
        "match_start",
    )
    reported_secret = F.when((F.col("kind") != "opaque") | ~is_example, secret)
    classified = (
        lookup_join(candidates, count_ownership(candidates), "sha256", spread_by="row")
        .withColumn("verdict", verdict)
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list(reported_secret)).alias("secrets"))
    )
    empty_secrets = F.array().cast(f"array<struct<{_SECRET_FIELDS}>>")
    return classified.drop("row").union(
        scanned.filter("size(found) = 0").select("doc_id", empty_secrets)
    )


def count_ownership(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` for each ``sha256``."""
    return (
        candidates.select("sha256", "owner", "repository")
        .distinct()
        .groupBy("sha256", "owner")
        .count()
        .groupBy("sha256")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )


def looks_live(value: str) -> bool:
    """Return whether a value looks randomly generated and matches no known placeholder."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(freq * math.log2(freq) for freq in frequencies)
    has_letters_and_digits = any(map(str.isalpha, value)) and any(
        map(str.isdigit, value)
    )
    has_high_entropy = entropy >= min(2.8, 0.65 * math.log2(len(value)))
    return (
        has_high_entropy
        and (has_letters_and_digits or len(value) >= 20)
        and not re.search(_PLACEHOLDER_PATTERN, value)
    )


def _scan_batch(rows: pa.RecordBatch) -> dict:
    match_flags = pc.match_substring_regex(rows["text"], _CANDIDATE_PATTERN).to_pylist()
    pairs = zip(rows["text"], match_flags, strict=True)
    return {
        "found": [
            _candidates(text.as_py()) if has_match else [] for text, has_match in pairs
        ]
    }


def _candidates(text: str) -> list[tuple]:
    spans = sorted(
        (*match.span(1), kind, match.start())
        for kind, (pattern, min_length) in BASE_SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )
    starts = [start for start, *_ in spans]
    running_max_end = [0, *accumulate((end for _, end, *_ in spans), max)]
    for match in re.finditer(_OPAQUE_TOKEN_PATTERN, text):
        overlaps = running_max_end[bisect_left(starts, match.end())] > match.start()
        if (
            not overlaps
            and re.search(r"\d[A-Za-z]+\d", match[0])
            and looks_live(match[0])
        ):
            spans.append((*match.span(), "opaque", match.start()))

    values = (text[start:end] for start, end, *_ in spans)
    return [
        (*span, hashlib.sha256(value.encode()).hexdigest(), looks_live(value))
        for span, value in zip(spans, values, strict=True)
    ]
