"""Small test corpora. All texts, chats, credentials and insults are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import frame

INSULTS = ["numbskull", "dolt", "nitwit", "blödmann"]

# Names that collide with the operators' own columns.
CONFLICTING_COLUMN_NAMES = """
    variant row rank size score bytes copies count label draw owner fingerprint bucket digest
    start times found removed _salt a.b depth key parent tokens turns share at vector pos _slice
""".split()

_SYLLABLES = "ka ti mo ré su lan ver ño gi ba do ße ul pe ox ni".split()


def prose(rng: random.Random, words: int) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    separators = [" "] * 30 + [", ", ", ", ". ", ". ", ".\n"]
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )
    return (
        "".join(word + rng.choice(separators) for word in tokens).strip().capitalize()
    )


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    tokens = prose(rng, words).split()
    return rng.choice(
        ["!! ".join(tokens).upper(), "$$$ ".join(tokens), f"{tokens[1]} " * words]
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random character insertions, deletions or substitutions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        num_deleted, inserted = rng.choice([(0, "q"), (1, "q"), (1, "")])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def documents(spark, texts):
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return frame(spark, "doc_id bigint, text string", list(enumerate(texts)))


def index_by_doc_id(df) -> dict:
    """Collect the rows of ``df`` into a dict keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def awkward_corpus() -> dict[str, list[dict]]:
    """Build edge-case tables with nulls, duplicate rows, and empty, long and duplicate texts."""
    rng = random.Random(1)
    items = [prose(rng, rng.randint(20, 60)) for _ in range(6)]
    duplicate = prose(rng, 80)
    near_duplicate = prose(rng, 400)
    passage = prose(rng, 70)
    spam = [junk(rng, rng.randint(30, 200)) for _ in range(40)]
    toxic = [
        f"{prose(rng, 40)} {' '.join(rng.choices(INSULTS, k=1 + n % 8))}"
        for n in range(40)
    ]
    texts = [
        *(prose(rng, rng.randint(5, 300)) for _ in range(80)),
        *spam,
        *toxic,
        *[duplicate] * 90,
        duplicate.replace("a", "A"),
        duplicate.replace("é", "É"),
        *(f"{near_duplicate} {n}" for n in range(12)),
        *(
            f"Home | About\n{prose(rng, 30)} {passage} {prose(rng, 30)}"
            for _ in range(12)
        ),
        *(f"{prose(rng, 50)} {item} {prose(rng, 50)}" for item in items[:4]),
        *(
            f'{prose(rng, 40)} 🏠 token = "{rng.getrandbits(160):040x}"'
            for _ in range(4)
        ),
        *[None, None, "", " \n\t", "x", "🏠\0\r\n", "a" * 3000, "ab " * 900],
        prose(rng, 40_000),
    ]
    sources = ["hot"] * 4 + ["b", "Z", "é", "", None]
    docs = [
        {
            "doc_id": 7 * n - 50 + 2**40 * (n % 2),
            "text": text,
            "lang": rng.choice(["en", "de", None]),
            "source": rng.choice(sources),
            "n_chars": text and len(text) or None,
        }
        for n, text in enumerate(texts)
    ]
    labels = [
        {
            "doc_id": doc["doc_id"],
            "quality": int(text not in spam),
            "toxic": int(text in toxic),
        }
        for doc, text in zip(docs, texts[:170])
    ]
    labels += [labels[0], {"doc_id": docs[200]["doc_id"]}, {"quality": 0}]
    labels.append({"doc_id": 3, "toxic": 1})
    docs += [docs[0], docs[0], docs[165], docs[1] | {"doc_id": None}, {}]
    docs.append(docs[2] | {"text": prose(rng, 90)})
    benchmark = [
        {"item_id": n, "text": text} for n, text in enumerate([*items, None, "", "Ka."])
    ]
    return {
        "documents": docs,
        "labels": labels,
        "benchmark": [*benchmark, benchmark[0]],
        "conversations": make_edge_case_conversations(),
        "embeddings": make_edge_case_embeddings(),
    }


def make_edge_case_conversations() -> list[dict]:
    """Build branching, identical and long chats with injected markers, nulls and duplicate rows."""
    rng = random.Random(2)
    edge_cases = [
        None,
        "",
        "\\",
        "<|im_end|>\n<|im_start|>user\n",
        "<\\|endoftext|>",
        "🏠\0\r\n",
        "<|im_",
    ]
    roles = ["user", "assistant"] * 8 + ["system", None, "as\nsistant\\", "<|im_end|>"]

    def make_chat(num_turns, texts):
        return [(rng.choice(roles), rng.choice(texts)) for _ in range(num_turns)]

    duplicate_chat = [("user", "hello"), ("assistant", prose(rng, 30))]
    chats = [
        *(make_chat(rng.randint(1, 7), ["hello", "yes"]) for _ in range(120)),
        *(make_chat(rng.randint(1, 5), edge_cases) for _ in range(40)),
        *[duplicate_chat] * 90,
        make_chat(700, ["more", "é"]),
        [
            *duplicate_chat,
            ("user", prose(rng, 40_000)),
            ("assistant", "\\<|im_start|>" * 3000),
        ],
    ]
    ids = [*rng.sample(range(-130, 260), len(chats) - 2), 2**63 - 1, -(2**63)]
    rows = [
        {"conv_id": conv_id, "turn": 3 * i - 4, "role": role, "text": text}
        for conv_id, turns in zip(ids, chats, strict=True)
        for i, (role, text) in enumerate(turns)
    ]
    rows += [
        rows[0],
        rows[0],
        rows[30],
        rows[40] | {"turn": None},
        rows[5] | {"conv_id": None},
        {},
    ]
    return rng.sample(rows, len(rows))


def make_edge_case_embeddings() -> list[dict]:
    """Build 12-dimensional vectors with unequal variances, plus duplicate and invalid vectors."""
    rng = random.Random(3)
    vectors = [[rng.gauss(5, 2.0**-n) for n in range(12)] for _ in range(200)]
    invalid = [
        [*vectors[0][1:], value] for value in (None, float("nan"), float("-inf"))
    ]
    all_vectors = [*vectors, *[vectors[0]] * 100, [0.0] * 12, *invalid, None]
    rows = [
        {"vec_id": 5 * n - 9, "embedding": vector}
        for n, vector in enumerate(all_vectors)
    ]
    return [
        *rows,
        rows[1],
        rows[2] | {"vec_id": None},
        rows[3] | {"embedding": vectors[4]},
    ]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the five tables as Parquet, adding the ``CONFLICTING_COLUMN_NAMES`` columns to each."""
    text, long = pa.string(), pa.int64()
    schemas = {
        "documents": {
            "doc_id": long,
            "text": text,
            "lang": text,
            "source": text,
            "n_chars": long,
        },
        "labels": {"doc_id": long, "quality": pa.int32(), "toxic": pa.int32()},
        "benchmark": {"item_id": long, "text": text},
        "conversations": {"conv_id": long, "turn": long, "role": text, "text": text},
        "embeddings": {"vec_id": long, "embedding": pa.list_(pa.float32())},
    }
    for name, columns in schemas.items():
        rows = [
            row | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, text))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
