"""Compare every query with a brute-force reference on generated, edge-case and empty tables.

The edge-case tables run with automatic broadcast joins disabled to exercise the same code paths
as large tables.
"""

import os
import re
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from tokenizers import Tokenizer

from readdress.llm import queries
from readdress.llm.secret_scan import looks_live
from tests.llm import brute_force
from tests.support import assert_results_equal, to_row_multiset, records, run_duckdb_sql

DATASET_FIXTURES = ["generated_tables", "awkward_corpus", "empty_corpus"]

pytestmark = pytest.mark.parametrize("tables", DATASET_FIXTURES)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since small queries are latency-bound."""

    def run_query(query_name, tables, folder):
        session = spark.newSession()
        if tables == "awkward_corpus":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return getattr(queries, query_name)(session, folder).toArrow()

    cases = [
        (item.originalname.removeprefix("test_"), item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results, tables):
    """Return the query result for the current test, which must be named ``test_<query>``."""
    return results[request.node.originalname.removeprefix("test_"), tables].result()


@pytest.fixture
def folder(request, tables):
    return request.getfixturevalue(tables)


@pytest.fixture
def docs(folder):
    """Return (doc_id, text, source) for each document with a non-null ID."""
    rows = records(folder, "documents")
    return [
        (r["doc_id"], r["text"] or "", r["source"])
        for r in rows
        if r["doc_id"] is not None
    ]


def test_secret_ownership(result, docs, folder):
    expected = Counter()
    for doc_id, text, _ in docs:
        secrets = brute_force.secrets(text, whole=True)
        counts = [
            sum(kind == name for kind, _, _ in secrets)
            for name in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        expected[
            doc_id,
            *counts,
            brute_force.sha256(serialized_spans.encode()),
            serialized_spans,
        ] += 1
    assert to_row_multiset(result, *result.column_names[:6]) == expected

    repos_by_secret = defaultdict(set)
    verdicts = Counter()
    for row in records(folder, "documents"):
        for _, start, end in brute_force.secrets(
            row["doc_id"] is not None and row["text"] or ""
        ):
            repos_by_secret[row["text"][start:end]].add((row["source"], row["lang"]))
    for doc_id, text, _ in docs:
        values = [text[start:end] for _, start, end in brute_force.secrets(text)]
        owner_counts = {
            value: len({owner for owner, _ in repos_by_secret[value]})
            for value in values
        }
        n_live = sum(owner_counts[value] == 1 and looks_live(value) for value in values)
        verdicts[
            doc_id,
            n_live,
            sum(owner_counts[v] >= 3 and len(repos_by_secret[v]) >= 5 for v in values),
        ] += 1
    assert to_row_multiset(result, "doc_id", "n_live", "n_example") == verdicts


def test_suffix_array_dedup(result, docs):
    expected = brute_force.repeats([text for _, text, _ in docs], 200)
    assert to_row_multiset(result) == Counter(
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for (doc_id, text, _), (spans, kept_bytes) in zip(docs, expected, strict=True)
    )


def test_token_attribution(result, docs):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = Counter(
        (doc_id, len(reference_tokenizer.encode(text, add_special_tokens=False)))
        for doc_id, text, _ in docs
    )
    assert to_row_multiset(result, "doc_id", "n_tokens") == expected
    for row in result.to_pylist():
        assert row["title_tokens"] + row["body_tokens"] == row["n_tokens"]
        assert sum(section["tokens"] for section in row["sections"]) == row["n_tokens"]


def test_exact_dedup(result, docs, folder):
    assert_results_equal(result, run_duckdb_sql(queries.EXACT_DEDUP_SQL, folder))
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in docs:
        ids_by_text[text.encode().lower()].append(doc_id)
    assert to_row_multiset(result) == Counter(
        (doc_id, max(ids), len(ids), doc_id == max(ids), brute_force.sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_simhash_groups(result, docs):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text, _ in docs]
    components = brute_force.components(fingerprints, 4)
    assert to_row_multiset(result) == Counter(
        (id_, f"{bits:016x}", components[id_]) for id_, bits in fingerprints
    )


def test_source_mix(result, docs):
    doc_sizes = [
        (doc_id, len(text.encode().split()), source) for doc_id, text, source in docs
    ]
    total_words, sampled_words = Counter(), Counter()
    for _, size, source in doc_sizes:
        total_words[source] += size
    assert to_row_multiset(result, "doc_id", "size", "source_size") == Counter(
        (doc_id, size, total_words[source]) for doc_id, size, source in doc_sizes
    )
    targets = brute_force.target_word_counts(total_words)
    sources = {doc_id: source for doc_id, _, source in docs}
    for row in result.to_pylist():
        assert row["target"] == pytest.approx(targets[sources[row["doc_id"]]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[sources[row["doc_id"]]] += row["taken"]
    for source, target in targets.items():
        max_doc_size = max(
            size for _, size, doc_source in doc_sizes if doc_source == source
        )
        assert abs(sampled_words[source] - target) <= (max_doc_size + 1) / 2


def test_quality_scores(result, docs, folder):
    assert to_row_multiset(result, "doc_id", "held_out") == Counter(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id, _, _ in docs
    )
    labels = {row["doc_id"]: row["quality"] for row in records(folder, "labels")}
    rows = result.to_pylist()
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    holdout = [
        row for row in rows if row["held_out"] and labels.get(row["doc_id"]) is not None
    ]
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in holdout
    ) >= 0.9 * len(holdout)


def test_toxicity_severity(result, docs):
    assert to_row_multiset(result, "doc_id") == Counter(
        (doc_id,) for doc_id, _, _ in docs
    )
    for row in result.to_pylist():
        assert 0 <= row["score"] <= row["expected_severity"] <= 3
        assert row["toxic"] == (row["score"] >= 0.5) == (row["grade"] > 0)


def test_line_dedup(result, docs):
    seen, duplicate_counts = set(), {}
    for doc_id, text in sorted({(doc_id, text) for doc_id, text, _ in docs}):
        lines = [
            words
            for line in text.casefold().split("\n")
            if (words := tuple(line.split()))
        ]
        duplicate_counts[doc_id, text] = len(lines) - len(set(lines) - seen)
        seen.update(lines)
    expected = Counter(
        (doc_id, duplicate_counts[doc_id, text], len(text)) for doc_id, text, _ in docs
    )
    assert expected == Counter(
        (row["doc_id"], row["n_repeated_lines"], len(row["text"]) + row["n_removed"])
        for row in result.to_pylist()
    )

    sorted_docs = sorted(duplicate_counts)
    expected_rows = {}
    for doc, (lines, passages, merged_spans, deduped_text) in zip(
        sorted_docs, brute_force.repeated_units([text for _, text in sorted_docs], 50)
    ):
        sizes = (
            sum(end - start for start, end in spans)
            for spans in (merged_spans, lines, passages)
        )
        serialized_spans = ",".join(f"{start}:{end}" for start, end in merged_spans)
        expected_rows[doc] = (
            doc[0],
            len(lines),
            len(passages),
            *sizes,
            serialized_spans,
            deduped_text,
        )
    assert to_row_multiset(result) == Counter(
        expected_rows[doc_id, text] for doc_id, text, _ in docs
    )


def test_benchmark_leaks(result, docs, folder):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    items = {
        row["item_id"]: normalize(row["text"]) for row in records(folder, "benchmark")
    }
    patterns = {
        id_: item if len(item) >= 16 else f" {item} "
        for id_, item in items.items()
        if item
    }
    expected = Counter()
    for doc_id, text, _ in docs:
        text = f" {normalize(text)} "
        matched_ids = [
            str(item_id) for item_id, pattern in patterns.items() if pattern in text
        ]
        expected[doc_id, bool(matched_ids), ",".join(matched_ids)] += 1
    assert to_row_multiset(result, "doc_id", "contaminated", "item_ids") == expected


def test_conversation_trie(result, folder):
    conversations = brute_force.group_conversation_turns(
        records(folder, "conversations")
    )
    assert to_row_multiset(result) == Counter(brute_force.trie_nodes(conversations))


def test_chat_examples(result, folder):
    assert_results_equal(result, run_duckdb_sql(queries.CHAT_EXAMPLES_SQL, folder))
    expected = brute_force.chat_digests(
        brute_force.group_conversation_turns(records(folder, "conversations"))
    )
    assert to_row_multiset(result, *result.column_names[:5]) == Counter(expected)


def test_whitened_embeddings(result, folder):
    brute_force.assert_whitened(result.to_pylist(), records(folder, "embeddings"))
