"""Convert conversations into training examples by prefix-target expansion.

Each reply becomes a separate example: the preceding turns are its context, and only the reply is
trained on. Turns are shuffled once. Examples, whose total size is quadratic in conversation length,
are built afterwards and never shuffled. Everything runs in the JVM.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.llm.conversations import select_turns


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``start``, role, newline, text, ``end`` and a newline.

    Control strings in a role or text are escaped with a backslash after their first character, so
    content cannot inject a turn or be tokenized as a special token. Backslashes are doubled, and
    newlines in a role are prefixed with a backslash. ``unescape`` restores the original exactly.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    """Additional control strings that are escaped but never emitted by the template."""

    def __post_init__(self):
        if any(len(c) < 2 or "\\" in c or "\n" in c for c in self.controls):
            raise ValueError(
                "a control string needs two characters, no backslash or line break"
            )
        for control, marker in product(self.controls, (self.start, self.end)):
            if any(
                marker.startswith(control[i:][: len(marker)])
                for i in range(1, len(control))
            ):
                raise ValueError(
                    f"the end of a text and {marker!r} could spell {control!r}"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    @property
    def footer(self) -> str:
        """The suffix written after a turn's text."""
        return f"{self.end}\n"

    def header(self, role: Column) -> Column:
        """Return the prefix written before a turn's text."""
        escaped_role = F.replace(self.escape(role), F.lit("\n"), F.lit("\\\n"))
        return F.concat(F.lit(self.start), escaped_role, F.lit("\n"))

    def render(self, turn: Column) -> Column:
        """Render a struct of ``role`` and ``text`` as a formatted turn."""
        return F.concat(
            self.header(turn["role"]), self.escape(turn["text"]), F.lit(self.footer)
        )

    def escape(self, text: Column) -> Column:
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls)
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, text: Column) -> Column:
        """Parse formatted text into structs of each turn's original ``role`` and ``text``."""
        role_regex = r"((?:[^\\\n]++|\\.)*+)"
        turn_regex = F.lit(
            rf"(?s){re.escape(self.start)}{role_regex}\n(.*?){re.escape(self.end)}\n"
        )
        return F.zip_with(
            F.regexp_extract_all(text, turn_regex, 1),
            F.regexp_extract_all(text, turn_regex, 2),
            lambda role, content: F.struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            ),
        )


def expand_replies(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    reply_role: str = "assistant",
    train_on_end: bool = False,
    keep_unanswered: bool = True,
    task_bytes: int = 8 << 20,
    per_conversation: Callable[[DataFrame], DataFrame] = lambda examples: examples,
) -> DataFrame:
    """Build one training example per reply.

    Returns ``conv_id``, ``n_turns``, ``is_whole``, ``text``, ``loss_start`` and ``loss_end``.
    ``text`` contains the first ``n_turns`` turns, ending with the reply. The loss mask spans
    ``[loss_start, loss_end)`` in zero-based code points and covers the reply's text, plus the end
    marker if ``train_on_end`` is set. With ``keep_unanswered``, a conversation that does not end in
    a reply also produces a full example with an empty mask, so that no turn is lost. ``is_whole``
    flags the example that contains all turns.

    A conversation must fit in a single row, as must its last example. If its examples exceed about
    ``task_bytes``, it is first replicated to several tasks, each of which builds a shard of them.

    To aggregate or rank examples by ``conv_id``, pass that transformation as ``per_conversation``,
    and its result is returned instead. This avoids a shuffle for unsharded conversations.

    Null roles and texts are treated as empty, empty replies have an empty mask, and long texts are
    not truncated. Turns are ordered by ``turn`` (nulls first), then role and text; duplicate rows
    count as separate turns. Rows with a null ``conv_id`` are dropped, other columns are ignored,
    and empty input produces empty output.
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    grouped = (
        select_turns(conversations)
        .repartition("conv_id")
        .groupBy("conv_id")
        .agg(
            sorted_turns.alias("turns"),
            F.sum(F.octet_length("text") + 1).alias("bytes"),
        )
    )
    unsharded, sharded = (
        per_conversation(
            _build_examples(df, template, reply_role, train_on_end, keep_unanswered)
        )
        for df in _shard_long_conversations(grouped, task_bytes)
    )
    return unsharded.union(sharded)


def extract_trained_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start, end = (F.col(name).cast("int") for name in ("loss_start", "loss_end"))
    return template.unescape(F.substring("text", start + 1, end - start))


def _build_examples(
    conversations: DataFrame,
    template: ChatTemplate,
    reply_role: str,
    train_on_end: bool,
    keep_unanswered: bool,
) -> DataFrame:
    rendered = conversations.select(
        "conv_id",
        "share",
        "shares",
        F.col("turns.role").alias("roles"),
        F.transform("turns", template.render).alias("rendered"),
    )
    turn_idx = F.col("at")
    is_reply = F.col("role") == reply_role
    is_whole = turn_idx + 1 == F.size("rendered")
    examples = (
        rendered.select("*", F.posexplode("roles").alias("at", "role"))
        .filter(is_reply | (is_whole & F.lit(keep_unanswered)))
        .filter(F.pmod(F.hash(turn_idx), F.col("shares")) == F.col("share"))
        .withColumn("text", F.array_join(F.slice("rendered", 1, turn_idx + 1), ""))
        .withColumn("length", F.length("text").cast("long"))
    )
    turn_start = F.col("length") - F.length(F.get("rendered", turn_idx))
    start = turn_start + F.length(template.header(F.col("role")))
    end = F.col("length") - len(template.footer) + len(template.end) * train_on_end
    return examples.select(
        "conv_id",
        (turn_idx + 1).cast("long").alias("n_turns"),
        is_whole.alias("is_whole"),
        "text",
        F.when(is_reply, start).otherwise(F.col("length")).alias("loss_start"),
        F.when(is_reply, end).otherwise(F.col("length")).alias("loss_end"),
    )


def _shard_long_conversations(
    conversations: DataFrame, task_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return short conversations without reshuffling, and long ones replicated once per shard."""
    # About every other turn is a reply, and its example averages half of the conversation.
    example_bytes = F.col("bytes") * F.size("turns") / 4
    n_shards = F.least(F.ceil(example_bytes / task_bytes), F.size("turns")).cast("int")
    df = conversations.select("conv_id", "turns", n_shards.alias("shares"))
    unsharded = df.filter("shares = 1").withColumn("share", F.lit(0))
    sharded = df.filter("shares > 1").withColumn(
        "share", F.expr("explode(sequence(0, shares - 1))")
    )
    # Set the partition count explicitly, or AQE would coalesce the shards due to their small input.
    n_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return unsharded, sharded.repartition(n_partitions, "conv_id", "share")
