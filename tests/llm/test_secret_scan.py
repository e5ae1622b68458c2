"""Tests for secret detection and classification. All credentials are fake."""

import random

from pyspark.sql import functions as F

from readdress.llm.queries import secret_ownership
from readdress.llm.secret_scan import scan_secrets
from tests.llm import brute_force
from tests.llm.corpora import index_by_doc_id, documents, write
from tests.support import frame

MANUAL = "q7Lm2xVb9Rt4"
PRIVATE = "Zk3p8Wn5Hc1y"
FORKED = "u6Jd4Fs8Ne2w"
OPAQUE = "Rk9x2Lq7Vm4Zt8Bn3Yw6Hs"
COPIED_OPAQUE = "Tj5w8Mp2Xc7Kd4Gv9Qz3Ln"


def test_ownership_separates_copied_examples_from_live_credentials(shuffling):
    rows = [
        *((f"o{n % 4}", f"r{n}", f"token={MANUAL} {COPIED_OPAQUE}") for n in range(40)),
        *(("ana", f"r{n % 7}", f"API_KEY: '{PRIVATE}'") for n in range(14)),
        ("ana", "site", f"secret={FORKED}"),
        (None, None, f"secret={FORKED}"),
        ("eva", "site", f"password = changeme or {OPAQUE}"),
        ("eva", "site", "a-long-name-with-no-secret-2024 and nothing else"),
    ]
    docs = frame(
        shuffling,
        "doc_id long, who string, repo string, text string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    actual = {
        doc_id: [
            (s["kind"], s["repositories"], s["owners"], s["verdict"])
            for s in row["secrets"]
        ]
        for doc_id, row in index_by_doc_id(
            scan_secrets(docs, F.col("repo"), F.col("who"))
        ).items()
    }
    assert actual[0] == actual[39] == [("assign", 40, 4, "example")]
    assert actual[40] == [("assign", 7, 1, "live")]
    assert actual[54] == actual[55] == [("assign", 2, 2, "shared")]
    assert actual[56] == [("assign", 1, 1, "placeholder"), ("opaque", 1, 1, "live")]
    assert actual[57] == []


def test_scan_matches_applying_each_pattern_separately(spark):
    rng = random.Random(2)
    parts = "token TOKEN toKen ſecret apikey = : ' \" AKIA ABCD1234 0123abcd é 🏠 . x".split()
    texts = ["token:token:abcdef"]
    texts += ["".join(rng.choices([*parts, " "], k=400)) for _ in range(300)]
    texts += ["".join(rng.choices(parts[9:13], k=30)) for _ in range(200)]
    actual = index_by_doc_id(
        scan_secrets(documents(spark, texts), F.lit("r"), F.lit("o"))
    )
    kinds = set()
    for doc_id, text in enumerate(texts):
        spans = {(s["kind"], s["start"], s["end"]) for s in actual[doc_id]["secrets"]}
        assert {span for span in spans if span[0] != "opaque"} == set(
            brute_force.secrets(text)
        )
        kinds |= {kind for kind, _, _ in spans}
    assert kinds == {"assign", "access", "hex", "opaque"}


def test_assignment_span_starts_at_key_and_is_classified_by_value(spark, tmp_path):
    # Fake credentials. The first two texts share a value but have different keys and owners.
    cases = [
        (f"🏠 Token = '{FORKED}'", "assign:2:23", ""),
        (f"secret:{FORKED}", "assign:0:19", ""),
        (f'"API_KEY": "{PRIVATE}"', "assign:1:24", "assign:1:24"),
        (f"passwd={'a' * 24}", "assign:0:31,hex:7:31", ""),
        (f"AKIA{'X' * 16}TOKEN=xxxxxx", "access:0:25,assign:20:32", ""),
        ("password = short", "", ""),
    ]
    docs = [
        {"doc_id": n, "text": case[0], "source": f"o{n}"}
        for n, case in enumerate(cases)
    ]
    actual = index_by_doc_id(
        secret_ownership(spark, write(tmp_path, {"documents": docs}))
    )
    for doc_id, (_, spans, live_spans) in enumerate(cases):
        assert actual[doc_id]["spans"] == spans
        assert actual[doc_id]["base_sha256"] == brute_force.sha256(spans.encode())
        assert actual[doc_id]["live_spans"] == live_spans
