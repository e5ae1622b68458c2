"""Tests that mixing is reproducible and meets token budgets as closely as whole documents allow."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from readdress.llm import knapsack
from readdress.llm.knapsack import fit_budget
from readdress.llm.mixing import apply_mix, plan_mix
from tests.support import to_row_multiset, frame


def test_knapsack_finds_closest_sum():
    rng = random.Random(1)
    for _ in range(200):
        sizes = np.array(sorted(rng.sample(range(60), 4)))
        counts = np.array(rng.choices(range(1, 6), k=4))
        budget = rng.randrange(int(sizes @ counts))
        selected = fit_budget(sizes, counts, budget)
        sums = (
            sizes @ choice
            for choice in product(*(range(count + 1) for count in counts))
        )
        assert np.all((0 <= selected) & (selected <= counts))
        assert abs(sizes @ selected - budget) == min(
            abs(total - budget) for total in sums
        )


@pytest.mark.parametrize("table_bits", [22, 6])
def test_knapsack_finds_closest_sum_for_long_documents_and_large_budgets(
    monkeypatch, table_bits
):
    monkeypatch.setattr(knapsack, "_TABLE_BITS", table_bits)
    rng = random.Random(2)
    cases = [([2392, 12034, 15630, 17977], [3, 6, 1, 4], 160_686)]
    for _ in range(150):
        sizes, counts = sorted(rng.sample(range(2000, 20_000), 4)), rng.choices(
            range(1, 8), k=4
        )
        cases.append((sizes, counts, rng.randrange(np.dot(sizes, counts))))
    for sizes, counts, budget in cases:
        selected = fit_budget(np.array(sizes), np.array(counts), budget)
        sums = np.array([*product(*(range(count + 1) for count in counts))]) @ sizes
        assert np.all((0 <= selected) & (selected <= counts))
        assert abs(selected @ sizes - budget) == np.abs(sums - budget).min()


@pytest.mark.parametrize(
    ("beyond", "miss"), [(0, 0), (300, 148), (701, 1), (1900, 148), (152, 0)]
)
def test_knapsack_finds_closest_sum_for_large_source_with_skewed_lengths(beyond, miss):
    sizes = np.array([700, 1500, 2048])
    counts = np.array([1, 1, 10**10])
    budget = 2048 * 9 * 10**9 + beyond
    assert abs(sizes @ fit_budget(sizes, counts, budget) - budget) == miss
    assert (
        abs(sizes @ knapsack.closest_subset_sum(sizes, counts, budget) - budget) == miss
    )


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    sizes = np.arange(5000)
    counts = 10**10 // (sizes + 1)
    budget = int(sizes @ counts) // 3 + 1
    selected = fit_budget(sizes, counts, budget)
    assert sizes @ selected == budget
    assert np.allclose(selected[1:] / counts[1:], 1 / 3, atol=1e-3)


def test_sampling_equal_length_documents_depends_only_on_seed(spark, shuffling):
    def build_plan(session, num_partitions, seed):
        docs = session.range(0, 3000, 1, num_partitions).selectExpr(
            "id AS doc_id",
            "'' AS text",
            "if(id % 2 = 0, 10, 1 + id % 37) AS tokens",
            "elt(int(1 + id % 3), 'web', 'books', 'unweighted') AS source",
        )
        weights = frame(
            session, "source string, weight int", [("web", 3), ("books", 1)]
        )
        return docs, plan_mix(
            docs, weights, budget=0.2, size=F.col("tokens"), seed=seed
        )

    docs, plan = build_plan(spark, 1, seed=1)
    assert (
        to_row_multiset(plan)
        == to_row_multiset(build_plan(shuffling, 7, seed=1)[1])
        != to_row_multiset(build_plan(spark, 1, seed=2)[1])
    )

    total = docs.agg(F.sum("tokens")).first()[0]
    source_totals = apply_mix(docs, plan).groupBy("source").sum("tokens")
    assert to_row_multiset(source_totals) == Counter(
        [("web", round(total * 0.15)), ("books", round(total * 0.05))]
    )
