"""Splitting oversized buckets preserves all fuzzy matches. The misspelled streets are synthetic."""

import random

import pytest

from readdress.operators import similarity
from readdress.operators.similarity import near_duplicate_addresses
from tests import brute_force
from tests.support import frame, rows

SCHEMA = "entity_id bigint, parent_id bigint, postcode string, street string"


def add_random_typos(rng, text, alphabet):
    for _ in range(rng.randrange(5)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    ("originals", "letters", "bucket_size"),
    [
        pytest.param(
            ["calle sol", "calle luna 4", "Paseo"], "abcdeñ🏠 :", 8, id="streets"
        ),
        pytest.param(["", "ab", "abcd"], "abcd", 1, id="every short text"),
    ],
)
def test_oversized_block_matches_brute_force(spark, originals, letters, bucket_size):
    rng = random.Random(bucket_size)
    streets = [
        add_random_typos(rng, rng.choice(originals), letters) for _ in range(350)
    ]
    df = frame(
        spark, SCHEMA, [(key, 42, "0500", street) for key, street in enumerate(streets)]
    )
    expected = brute_force.near_duplicates(df.toArrow().to_pylist())
    assert {edit_distance for *_, edit_distance in expected} == {0, 1, 2}
    assert rows(near_duplicate_addresses(df, bucket_size)) == expected


def test_streets_with_common_prefix_and_suffix_match_brute_force(spark):
    rng = random.Random(7)
    infixes = (
        "".join(rng.choices("aabcde🏠🏡", k=rng.randrange(7))) for _ in range(400)
    )
    df = frame(
        spark,
        SCHEMA,
        [(key, 42, "1", f"🏠 a{infix}a 7") for key, infix in enumerate(infixes)],
    )
    expected = brute_force.near_duplicates(df.toArrow().to_pylist())
    assert rows(near_duplicate_addresses(df, bucket_size=4)) == expected


def test_candidate_pair_count_is_linear_for_single_character_differences(
    spark, monkeypatch
):
    pair_counts = []
    original_compare = similarity._compare

    def compare_spy(probes, members, edits):
        pair_counts.append(
            probes.select("bucket").join(members.select("bucket"), "bucket").count()
        )
        return original_compare(probes, members, edits)

    monkeypatch.setattr(similarity, "_compare", compare_spy)
    df = frame(
        spark, SCHEMA, [(n, 42, "1", f"calle {chr(0x4E00 + n)} 7") for n in range(2000)]
    )
    assert rows(near_duplicate_addresses(df)) == [(n, 42, 0, 1) for n in range(1, 2000)]
    assert sum(pair_counts) <= 10 * 2000


def test_matching_requires_same_customer_postcode_and_digits_and_compares_full_street(
    spark,
):
    long_prefix = "x" * 3000
    df = frame(
        spark,
        SCHEMA,
        [
            (1, 7, "0500", "Calle Sol 12"),
            (2, 7, "0500", " CALLE SÓL 1-2"),
            (3, 7, "0500", "Calle Sol 13"),
            (4, 7, "500", "Calle Sol 12"),
            (5, 8, "0500", "Calle Sol 12"),
            (6, 7, "0500", f"{long_prefix}abc"),
            (7, 7, "0500", f"{long_prefix}def"),
            (8, 7, "0500", f"{long_prefix}dex"),
        ],
    )
    assert rows(near_duplicate_addresses(df)) == [(2, 7, 1, 2), (8, 7, 7, 1)]
