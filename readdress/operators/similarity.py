"""Find near-duplicate addresses without comparing every pair of a customer's addresses.

Streets are blocked by customer, postcode and digits, and can only match within a block. Identical
spellings in a block are deduplicated. Small blocks are compared pairwise.

Oversized blocks are split using the pigeonhole principle of partition-based similarity joins (Li et
al., "Pass-Join", VLDB 2011): if a string is split into k + 1 segments, k edits leave at least one
intact. Each street is assigned to one sub-bucket per segment, and buckets that remain oversized are
split again on the remaining text. A bucket's common prefix and suffix cannot distinguish its
streets, so they are stripped before each split. Splitting stops once at most k characters remain.
If a bucket is still oversized, only its oldest street for each combination of those characters is
a candidate. Every candidate is verified against the full street, and no step loses a match.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readdress.functions import ascii_digits, folded, null_if_missing
from readdress.operators.counts import count_by_key
from readdress.operators.skew import lookup_join
from readdress.sources.scratch import materialize

MAX_EDITS = 2

_BLOCK_KEY = ["parent_id", "postcode", "digits"]
_SPELLING = ["entity_id", "parent_id", "block", "street"]


def near_duplicate_addresses(addresses: DataFrame, bucket_size: int = 16) -> DataFrame:
    """Match each address to the nearest older one within two edits, as ``match_id`` and ``edits``.

    Ties are broken by lowest key. Buckets with more than ``bucket_size`` spellings are split; this
    setting only affects performance, not the result.
    """
    is_valid = (
        null_if_missing("street").isNotNull() & null_if_missing("postcode").isNotNull()
    )
    valid_addresses = addresses.filter(F.isnotnull("parent_id") & is_valid).select(
        "entity_id",
        "parent_id",
        "postcode",
        ascii_digits("street").alias("digits"),
        "street",
    )
    # Use the lowest key as the block ID. Dropping singleton blocks eliminates most addresses.
    blocks = (
        valid_addresses.groupBy(_BLOCK_KEY)
        .agg(F.min("entity_id").alias("block"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = lookup_join(valid_addresses, blocks, _BLOCK_KEY)
    streets = materialize(
        candidates.withColumn("street", folded("street")).select(_SPELLING)
    )
    spellings = materialize(
        streets.groupBy("parent_id", "block", "street").agg(
            F.min("entity_id").alias("entity_id")
        )
    )
    originals = spellings.select(
        "block", "street", F.col("entity_id").alias("match_id")
    )
    exact_matches = (
        lookup_join(streets, originals, ["block", "street"])
        .filter(F.col("match_id") < F.col("entity_id"))
        .select("entity_id", "parent_id", "match_id", F.lit(0).alias("edits"))
    )
    return exact_matches.unionByName(_match_nearest_older(spellings, bucket_size))


def _match_nearest_older(spellings: DataFrame, bucket_size: int) -> DataFrame:
    """Match each spelling to the nearest older one by edit distance.

    In dense blocks, most streets have a match at distance 1. Finding those first leaves few probes
    for the much wider search at distance 2.
    """
    members = spellings.withColumns({"bucket": F.col("block"), "rest": F.col("street")})
    if (
        count_by_key(members, "bucket")
        .filter(F.col("row_count") > bucket_size)
        .isEmpty()
    ):
        return _select_best_matches(_compare(members, members, MAX_EDITS))
    probes, matches = members, []
    for edits in range(1, MAX_EDITS + 1):
        matches.append(
            materialize(
                _select_best_matches(_search(probes, members, edits, bucket_size))
            )
        )
        probes = probes.join(matches[-1], "entity_id", "left_anti")
    return reduce(DataFrame.union, matches)


def _search(
    probes: DataFrame, members: DataFrame, edits: int, bucket_size: int
) -> DataFrame:
    """Find older ``members`` within ``edits`` of each probe, always including the oldest match."""
    matches = []
    while not (
        oversized := materialize(
            _find_oversized_buckets(probes, members, edits, bucket_size)
        )
    ).isEmpty():
        leaf_members = lookup_join(members, oversized, "bucket", "left_anti")
        matches.append(
            _compare_within_buckets(probes, leaf_members, edits, bucket_size)
        )

        members = materialize(
            _cut(_strip_common_affixes(members, oversized), edits, probing=False)
        )
        probes = _cut(_strip_common_affixes(probes, oversized), edits, probing=True)
        bucket_min_ids = members.groupBy("bucket").agg(
            F.min("entity_id").alias("oldest")
        )
        matchable_probes = lookup_join(probes, bucket_min_ids, "bucket").filter(
            "oldest < entity_id"
        )
        probes = materialize(matchable_probes.drop("oldest").distinct())
    return reduce(
        DataFrame.union,
        matches,
        _compare_within_buckets(probes, members, edits, bucket_size),
    )


def _find_oversized_buckets(
    probes: DataFrame, members: DataFrame, edits: int, bucket_size: int
) -> DataFrame:
    """Return the probed buckets that need splitting.

    ``lead`` and ``trail`` hold the lengths of each bucket's common prefix and suffix.
    """
    oversized = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.max(F.length("rest")).alias("longest"))
        .filter((F.col("size") > bucket_size) & (F.col("longest") > edits))
    )
    members_and_probes = members.withColumn("probing", F.lit(False)).unionByName(
        probes.withColumn("probing", F.lit(True))
    )
    return (
        lookup_join(
            members_and_probes, oversized.select("bucket"), "bucket", "left_semi"
        )
        .groupBy("bucket")
        .agg(
            F.expr(f"{_common_prefix_length('rest')} AS lead"),
            F.expr(f"{_common_prefix_length('reverse(rest)')} AS trail"),
            F.min(F.length("rest")).alias("shortest"),
            F.bool_or("probing").alias("probed"),
        )
        .filter("probed")
        .selectExpr("bucket", "lead", "least(trail, shortest - lead) AS trail")
    )


def _common_prefix_length(text: str) -> str:
    """Build a SQL aggregate for the length of the longest common prefix of ``text``.

    A prefix shared by the minimum and maximum strings is shared by the whole group.
    """
    min_max_chars = ", ".join(f"split({agg}({text}), '')" for agg in ("min", "max"))
    char_matches = (
        f"array_append(zip_with({min_max_chars}, (low, high) -> low <=> high), false)"
    )
    return f"int(least(array_position({char_matches}, false) - 1, min(length({text}))))"


def _strip_common_affixes(streets: DataFrame, crowded: DataFrame) -> DataFrame:
    """Keep streets in ``crowded`` buckets and strip the common prefix and suffix from ``rest``."""
    stripped = F.expr("substr(rest, lead + 1, length(rest) - lead - trail)")
    return lookup_join(streets, crowded, "bucket").withColumn("rest", stripped)


def _cut(streets: DataFrame, edits: int, probing: bool) -> DataFrame:
    """Assign each street to one sub-bucket per segment and remove that segment from ``rest``.

    Members are segmented by their own length. Probes are segmented as a match would be: for every
    possible match length and every offset that edits around an intact segment can produce.
    """
    num_segments = edits + 1
    offsets = range(-edits, edits + 1) if probing else [0]
    segment_specs = ", ".join(
        f"struct({segment} AS piece, {length_diff} AS growth, {shift} AS shift)"
        for segment in range(num_segments)
        for length_diff in offsets
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= edits - segment
    )
    return (
        streets.selectExpr("*", f"inline(array({segment_specs}))")
        .selectExpr(
            "*",
            "length(rest) - growth AS span",
            f"int(span * piece div {num_segments}) + shift AS head",
            f"int(span * (piece + 1) div {num_segments}) + shift AS tail",
        )
        .filter("span >= 0 AND head >= 0 AND tail <= length(rest)")
        .selectExpr(
            *_SPELLING,
            "xxhash64(bucket, span, piece, substr(rest, head + 1, tail - head)) AS bucket",
            "left(rest, head) || substr(rest, tail + 1) AS rest",
        )
    )


def _compare_within_buckets(
    probes: DataFrame, members: DataFrame, edits: int, bucket_size: int
) -> DataFrame:
    """Compare probes with members in buckets that are small or cannot be split further.

    In an unsplittable bucket, streets of equal length differ in at most two positions. A character
    at such a position either matches a nearby probe character or costs one edit regardless of its
    value. The oldest street for each character combination can therefore represent the rest.
    """
    group_cols = ["bucket", "span"]
    members = members.withColumn("span", F.length("street"))
    oversized = materialize(
        members.groupBy(group_cols).count().filter(F.col("count") > bucket_size)
    )
    if oversized.isEmpty():
        return _compare(probes, members, edits)

    large_group_members = materialize(
        lookup_join(members, oversized, group_cols, "left_semi")
    )
    diff_positions = materialize(
        large_group_members.groupBy(group_cols).agg(
            F.expr(f"{_common_prefix_length('street')} + 1 AS first"),
            F.expr(f"span - {_common_prefix_length('reverse(street)')} AS last"),
        )
    )
    representatives = (
        _bucket_by_characters(
            lookup_join(large_group_members, diff_positions, group_cols), reach=0
        )
        .groupBy("block", "bucket")
        .agg(
            F.min("entity_id").alias("entity_id"),
            F.min_by("street", "entity_id").alias("street"),
        )
    )
    expanded_probes = _bucket_by_characters(
        lookup_join(probes, diff_positions, "bucket"), reach=edits
    )
    small_group_members = lookup_join(members, oversized, group_cols, "left_anti")
    return _compare(probes, small_group_members, edits).union(
        _compare(expanded_probes, representatives, edits)
    )


def _bucket_by_characters(streets: DataFrame, reach: int) -> DataFrame:
    """Assign each street to one bucket per character combination at ``first`` and ``last``.

    Each position takes either a wildcard or a character at most ``reach`` positions away.
    """
    for position in ("first", "last"):
        shifts = range(-reach, reach + 1)
        nearby_chars = (
            f"substr(street, greatest({position} + {shift}, 1), 1)" for shift in shifts
        )
        candidate_chars = F.expr(
            f"explode(array_distinct(array('', {', '.join(nearby_chars)})))"
        )
        streets = streets.withColumn(f"{position}_character", candidate_chars)
    bucket = F.xxhash64("bucket", "span", "first_character", "last_character")
    return streets.select(*_SPELLING, bucket.alias("bucket"))


def _compare(probes: DataFrame, members: DataFrame, edits: int) -> DataFrame:
    candidates = members.selectExpr(
        "block", "bucket", "entity_id AS match_id", "street AS older_street"
    )
    distance = F.levenshtein("street", "older_street", edits)
    return (
        lookup_join(probes, candidates, ["block", "bucket"])
        .filter(F.col("match_id") < F.col("entity_id"))
        .select("entity_id", "parent_id", "match_id", distance.alias("edits"))
        .filter(F.col("edits") >= 0)
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    oldest_per_distance = (
        F.min(F.when(F.col("edits") == edits, F.col("match_id")))
        for edits in range(1, MAX_EDITS + 1)
    )
    return matches.groupBy("entity_id", "parent_id").agg(
        F.coalesce(*oldest_per_distance).alias("match_id"),
        F.min("edits").alias("edits"),
    )
