"""Relational chat formatting: conversations as one training text each, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks of the template. A turn is ``<|role|>text<|/|>``; neighbouring turns of
#: one role share one block, with ``<|&|>`` between their texts.
END = "<|/|>\n"
AND = "<|&|>"
#: A role of null. URL encoding, which role names go through, never gives "?".
NO_ROLE = "?"
#: What follows "<" or "[" in a control string: those of this template and the
#: common ones of other chat templates, which tokenizers may treat specially.
CONTROL_TAIL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    r"""Break every control string with a backslash after its first character.

    Text that already looks broken gets one more backslash, so :func:`unescape`
    gives back any text exactly; text without control strings stays as it is.
    """
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAIL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL_TAIL, "$1$2")


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, the text ``formatted`` and its ``loss_runs``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. The turns of a
    conversation are collected as structs and sorted by turn number; equal
    numbers are ordered by role, then text, and nulls come first. Adjacent turns
    of one role are merged into one block. Null texts are empty, a null role is
    a role of its own, and rows without a conversation id are one conversation.

    ``loss_runs`` is the loss mask in run lengths, one pair for each turn:
    ``skip`` characters without loss, then ``keep`` characters with loss. What
    follows the last run has no loss.
    """
    role = F.coalesce(F.url_encode(F.col("role")), F.lit(NO_ROLE))
    turn = F.struct(F.col("turn"), role.alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"),
                    F.coalesce(F.col("role").isin(*trained_roles), F.lit(False)).alias("trained"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def role_at(i: Column) -> Column:
        return F.get(F.col("turns"), i)["role"]

    def lead_in(t: Column, i: Column) -> Column:
        """What stands before a turn's text: a mark between merged turns, or the start of a block."""
        start = F.concat(F.lit("<|"), t["role"], F.lit("|>"))
        return (F.when(i == 0, start).when(role_at(i - 1) == t["role"], F.lit(AND))
                .otherwise(F.concat(F.lit(END), start)))

    def run(t: Column, i: Column) -> Column:
        before, length = F.char_length(lead_in(t, i)), F.char_length(t["text"])
        return F.struct(F.when(t["trained"], before).otherwise(before + length).alias("skip"),
                        F.when(t["trained"], length).otherwise(0).alias("keep"))

    pieces = F.transform("turns", lambda t, i: F.concat(lead_in(t, i), t["text"]))
    return collected.select("conv_id", F.concat(F.array_join(pieces, ""), F.lit(END)).alias("formatted"),
                            F.transform("turns", run).alias("loss_runs"))


def parse_turns(formatted: Column) -> Column:
    """The original turns of a formatted text, as an array of (role, text)."""
    blocks = F.split(formatted, r"\Q" + END + r"\E")
    blocks = F.slice(blocks, 1, F.size(blocks) - 1)

    def texts(block: Column) -> Column:
        name = F.regexp_extract(block, r"^<\|([^|]*)\|>", 1)
        role = F.when(name != NO_ROLE, F.url_decode(name))
        body = F.substr(block, F.char_length(name) + 5)
        return F.transform(F.split(body, r"\Q" + AND + r"\E"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, texts))


def masked_texts(formatted: Column, loss_runs: Column) -> Column:
    """The original texts under the loss mask, in order."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(state: Column, run: Column) -> Column:
        here = state["at"] + run["skip"]
        text = F.when(run["keep"] > 0, F.array(unescape(F.substr(formatted, here, run["keep"]))))
        return F.struct((here + run["keep"]).alias("at"),
                        F.concat(state["texts"], F.coalesce(text, F.array().cast("array<string>"))).alias("texts"))

    return F.aggregate(loss_runs, start, step)["texts"]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, taken from the formatted text and its mask alone.

    ``turns_sha256`` covers role, line end, text, line end of each turn, and
    ``loss_sha256`` the text under the loss mask, both in their original form.
    """
    said = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.withColumns({"turns": parse_turns(F.col("formatted")),
                                   "loss": F.array_join(masked_texts(F.col("formatted"), F.col("loss_runs")), "")})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
