"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched, combinations, compress, cycle, groupby

import numpy as np
import xxhash


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def secrets(text: str, whole: bool = False) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each secret value, or full match if ``whole``, in order."""
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.finditer(assignment, text, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    findings = [
        (kind, *match.span(0 if whole else group))
        for kind, matches, group, min_length in detectors
        for match in matches
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def repeats(texts: list[str], size: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's spans of duplicate ``size``-byte substrings and its remaining bytes."""
    encoded = [text.encode() for text in texts]
    counts = Counter(
        data[i : i + size] for data in encoded for i in range(len(data) - size + 1)
    )
    results = []
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if counts[data[i : i + size]] > 1:
                removed[i : i + size] = True
        runs = [
            list(run)
            for flag, run in groupby(range(len(data)), removed.__getitem__)
            if flag
        ]
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], remaining))
    return results


def repeated_units(texts: list[str], size: int) -> list[tuple[list, list, list, str]]:
    """Deduplicate texts in rank order; return line, passage and merged spans and cleaned text."""

    def normalize(text):
        return tuple(unicodedata.normalize("NFC", text).casefold().split())

    def mask_to_spans(mask):
        return list(
            batched(np.flatnonzero(np.diff(mask, prepend=False, append=False)), 2)
        )

    seen_lines, first_seen, results = set(), {}, []
    for rank, text in enumerate(texts):
        words = list(re.finditer(r"\S+\s*", text))
        removed = np.zeros(len(text), bool)
        tokens = normalize(text)
        for i in range(len(words) - size + 1):
            first_rank, first_pos = first_seen.setdefault(
                tokens[i : i + size], (rank, i)
            )
            for word in words[
                max(i, first_pos + size) if first_rank == rank else i : i + size
            ]:
                removed[word.start() : word.end()] = True
        for start, end in mask_to_spans(removed):
            trimmed_end = start + len(text[start:end].rstrip())
            if (
                text[start - 1 : start] not in ("", "\n")
                and "\n" in text[trimmed_end:end]
            ):
                removed[trimmed_end:end] = False
        passages, lines = mask_to_spans(removed), []
        for line in re.finditer(r"[^\n]+\n?", text):
            if line[0].split() and normalize(line[0]) in seen_lines:
                lines.append(line.span())
                removed[line.start() : line.end()] = True
            seen_lines.add(normalize(line[0]))
        results.append(
            (lines, passages, mask_to_spans(removed), "".join(compress(text, ~removed)))
        )
    return results


def simhash(text: str, width: int = 4) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    fingerprints: list[tuple[int, int]], max_distance: int
) -> dict[int, int]:
    """Given ``(id, fingerprint)`` pairs, map each ID to the smallest in its connected component."""
    groups = {node: {node} for node, _ in fingerprints}
    for (a, hash_a), (b, hash_b) in combinations(fingerprints, 2):
        if (hash_a ^ hash_b).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in groups.items()}


def target_word_counts(sizes: dict) -> dict:
    """Allocate 150% of all words to sources by weights 5, 2, 1, capping each at twice its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = dict(zip(sources, cycle((5, 2, 1)))), {}
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        uncapped = {src: weight for src, weight in weights.items() if src not in capped}
        shares = {
            src: budget * weight / sum(uncapped.values())
            for src, weight in uncapped.items()
        }
        newly_capped = {
            src: 2 * sizes[src] for src in uncapped if shares[src] > 2 * sizes[src]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def fewest_edits(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_byte in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (byte != pattern_byte),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def group_conversation_turns(rows: list[dict]) -> dict[int, tuple]:
    """Map each conversation ID to its ordered ``(role, text)`` turns."""
    turns = [
        (
            r["conv_id"],
            r["turn"] is not None,
            r["turn"] or 0,
            r["role"] or "",
            r["text"] or "",
        )
        for r in rows
        if r["conv_id"] is not None
    ]
    grouped = groupby(sorted(turns), lambda turn: turn[0])
    return {conv_id: tuple(turn[3:] for turn in group) for conv_id, group in grouped}


def trie_nodes(conversations: dict[int, tuple]) -> list[tuple]:
    """Return the expected report row for each distinct prefix, aggregating subtrees bottom-up."""
    members = defaultdict(list)
    children = defaultdict(list)
    totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    nodes = []
    for prefix, ids in sorted(members.items(), key=lambda node: -len(node[0])):
        subtotals = [totals[child] for child in children[prefix]]
        node_savings = (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
        totals[prefix] = sum(n for n, _ in subtotals) or 1, node_savings + sum(
            s for _, s in subtotals
        )
        children[prefix[:-1]].append(prefix)
        ending_ids = ",".join(
            str(id_) for id_ in ids if len(conversations[id_]) == len(prefix)
        )
        keys = ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                *keys,
                len(ids),
                len(subtotals),
                *totals[prefix],
                sha256(ending_ids.encode()),
            )
        )
    return nodes


def chat_digests(conversations: dict[int, tuple]) -> list[tuple]:
    """Return each conversation's ID, turn count, turn digest, reply length and reply digest."""
    rows = []
    for conv_id, turns in conversations.items():
        lines = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        replies = "".join(text for role, text in turns if role == "assistant")
        rows.append(
            (conv_id, len(turns), sha256(lines), len(replies), sha256(replies.encode()))
        )
    return rows


def assert_whitened(
    report: list[dict], embeddings: list[dict], offset: int = 0
) -> None:
    """Assert that the report matches a floating-point eigensolver, up to each component's sign."""
    valid_rows = [
        (
            row["vec_id"],
            [math.floor(1024 * entry) + offset for entry in row["embedding"]],
        )
        for row in embeddings
        if row["embedding"]
        and all(c is not None and math.isfinite(c) for c in row["embedding"])
    ]
    assert len(report) == 8 * (n := len(valid_rows))
    if not valid_rows:
        return
    points = np.array([vector for _, vector in valid_rows], object)
    deviations = ((n * points - points.sum(axis=0)) ** 2).sum(axis=1)
    centred = (points - points.sum(axis=0) / n).astype(float)
    variances, components = np.linalg.eigh(centred.T @ centred / n)
    keys = [
        (vec_id, deviation) for (vec_id, _), deviation in zip(valid_rows, deviations)
    ]
    for rank in range(1, 9):
        rows = [row for row in report if row["component"] == rank]
        assert Counter((row["vec_id"], row["deviation"]) for row in rows) == Counter(
            keys
        )
        values = dict(
            zip(keys, centred @ components[:, -rank] / variances[-rank] ** 0.5)
        )
        expected = np.array([values[row["vec_id"], row["deviation"]] for row in rows])
        actual = np.array([row["whitened"] for row in rows])
        assert np.allclose(
            actual, expected * np.sign(actual @ expected), rtol=0, atol=1e-8
        )
        variance_ratio = variances[-rank] / variances.sum()
        assert all(
            row["n"] == n and math.isclose(row["explained"], variance_ratio)
            for row in rows
        )
    (error,) = {row["identity_error"] for row in report}
    assert 0 <= error < 1e-10
