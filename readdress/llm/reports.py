"""Flat reports on tries, chat examples and whitened vectors, for comparing runs and auditing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readdress.llm.chat_format import ChatTemplate, extract_trained_text
from readdress.llm.corpus import stage
from readdress.llm.digests import EMPTY_SHA256, id_list_sha256
from readdress.llm.prefix_trie import NODE_KEY, PrefixTrie
from readdress.llm.whitening import WhiteningModel, identity_error, whiten


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return per-node metrics, with ``ends_sha256`` hashing the ids of conversations ending there."""
    return trie.nodes.join(
        id_list_sha256(trie.endings, NODE_KEY, "member"), NODE_KEY, "left"
    ).select(
        *NODE_KEY,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )


def read_back(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples back into turns and summarize them per conversation.

    ``n_turns`` and ``turns_sha256`` (each turn's role and text, both newline-terminated) come from
    the full-conversation example. ``loss_chars`` and ``loss_sha256`` cover all text selected by the
    loss masks, in order. ``formatted_chars`` and ``n_examples`` measure the output size.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    parsed = examples.select(
        "conv_id",
        F.when(F.col("is_whole"), template.parse(F.col("text"))).alias("turns"),
        F.struct("n_turns", extract_trained_text(template).alias("text")).alias(
            "reply"
        ),
        F.length("text").alias("chars"),
    )
    hashed = parsed.select(
        "conv_id",
        "reply",
        "chars",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return hashed.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum(F.length("reply.text")).alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def whitening_report(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return one row per vector and component, with model metrics and the measured whitening error.

    ``deviation`` grows quadratically with ``n`` and is null if it overflows a 64-bit integer.
    ``deviation_digits`` always contains the full value as a string.
    """
    whitened = stage(whiten(vectors, model))
    error = identity_error(whitened, len(model.variances))
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long"),
        F.col("col").alias("whitened"),
        F.get(explained_variance, "pos").alias("explained"),
        F.lit(error).alias("identity_error"),
        F.col("deviation").cast("string").alias("deviation_digits"),
    )
