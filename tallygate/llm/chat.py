"""Conversations as one training text each, with the parts to learn from marked, and the way back to turns.

A message looks like ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.  Adjacent
turns of one role share a message; ``<|im_next|>`` stands between their texts.  Inside texts and roles every
``<|`` is written with a backslash between its two characters (and one more where backslashes stand there
already), so no text can forge a marker, and reading gives back exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.llm.text import let

START, NEXT, END, LINE_BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|br|>"


def escaped(text: Column) -> Column:
    """``text`` without any ``<|``, so that it cannot hold a marker."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _message(turns: Column) -> Column:
    """The segments of one message from its turns, which all have the same role."""
    role = turns[0]["role"]
    header = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    body = F.transform(
        turns,
        lambda turn, i: F.array(
            _segment(F.when(i == 0, header).otherwise(F.lit(NEXT)), F.lit(False)),
            _segment(escaped(turn["text"]), role == "assistant"),
        ),
    )
    return F.concat(F.flatten(body), F.array(_segment(F.lit(END), F.lit(False))))


def _messages(turns: Column) -> Column:
    """Cut turns into the longest runs of one role."""
    first = F.filter(
        F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"])
    )
    return let(
        first,
        lambda at: F.transform(
            at, lambda start, k: F.slice(turns, start + 1, F.coalesce(F.get(at, k + 1), F.size(turns)) - start)
        ),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row (conv_id, text, segments) for each conversation, from rows (conv_id, turn, role, text).

    ``segments`` are the pieces of ``text`` in order; those with ``loss`` are what a model is to learn: the
    texts of role ``assistant``, without any marker.

    Turns are put in the order of ``turn``, then role and text; rows without a turn number come first.  A repeated row
    is a turn of its own.  A null role or text counts as empty.  Rows without a conv_id form one conversation
    with a null conv_id.  Further columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy("conv_id").agg(F.collect_list(turn).alias("turns"))
    segments = let(F.sort_array("turns"), lambda sorted_turns: F.flatten(F.transform(_messages(sorted_turns), _message)))
    return turns.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join("segments.text", "").alias("text"), "segments"
    )


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of, in order."""

    def turns(message: Column) -> Column:
        role = F.substring_index(F.substr(message, F.lit(len(START) + 1)), "\n", 1)
        body = F.substr(message, F.length(role) + len(START) + 2)
        name = unescaped(F.replace(role, F.lit(LINE_BREAK), F.lit("\n")))
        return F.transform(
            F.split(body, r"<\|im_next\|>"), lambda part: F.struct(name.alias("role"), unescaped(part).alias("text"))
        )

    messages = F.split(text, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(messages, 1, F.size(messages) - 1), turns))
