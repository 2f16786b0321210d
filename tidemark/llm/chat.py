"""Format conversations as marked text segments with a loss flag each, and read them back.

A finite-state machine over roles checks the order of turns. The template says which
segments a turn consists of and which of them a model is trained on. Control strings
inside texts are escaped, so that only the template's own marks are marks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The segments of a turn, each with whether an assistant's turn is trained on it.
TEMPLATE = (("<|im_start|>{role}\n", False), ("{text}", True), ("<|im_end|>\n", False))
TRAINED_ROLES = ("assistant",)
#: Which roles may follow a role; None is the start of a conversation.
NEXT_ROLES = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)
SEGMENTS = "conv_id long, segment long, turn long, text string, loss boolean, in_order boolean"


def escape(text: str) -> str:
    """Put a backslash between ``<`` and ``|``, and one more where there are some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def _format(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation = role = None
    turn = segment = 0
    for batch in batches:
        out = []
        for conv_id, next_role, text in zip(batch.conv_id, batch.role, batch.text):
            if conv_id != conversation or not turn:
                conversation, role, turn, segment = conv_id, None, 0, 0
            in_order = next_role in NEXT_ROLES.get(role, ())
            for part, trained in TEMPLATE:
                filled = part.replace("{role}", _escape_role(next_role)) if "{role}" in part else part.replace("{text}", escape(text))
                out.append((conv_id, segment, turn, filled, trained and next_role in TRAINED_ROLES, in_order))
                segment += 1
            role, turn = next_role, turn + 1
        yield pd.DataFrame(out, columns=["conv_id", "segment", "turn", "text", "loss", "in_order"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per text segment: ``conv_id, segment, turn, text, loss, in_order``.

    Takes ``conv_id, turn, role, text``. Segments and turns are numbered from 0 by
    ``turn``; rows of one turn number stand in the order of role and text, repeated rows
    each count. A null role or text is empty, and rows without ``conv_id`` form no
    conversation and are left out. ``in_order`` is false for a turn whose role may not
    follow the one before it; the turn is formatted all the same.

    Rows stream through a task in order, so a conversation may have any number of turns.
    """
    rows = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInPandas(_format, SEGMENTS))


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation = None

    def summary():
        return pd.DataFrame([(conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)],
                            columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        for conv_id, text, trained in zip(batch.conv_id, batch.text, batch.loss):
            if conv_id != conversation:
                if conversation is not None:
                    yield summary()
                conversation, n_turns, loss_chars, chars = conv_id, 0, 0, 0
                turns, loss, formatted = hashlib.sha256(), hashlib.sha256(), []
            chars += len(text)
            formatted.append(text)
            if trained:
                plain = unescape(text)
                loss_chars += len(plain)
                loss.update(plain.encode())
            if text.endswith("<|im_end|>\n") and (found := TURN.fullmatch("".join(formatted))):
                turns.update(f"{_unescape_role(found[1])}\n{unescape(found[2])}\n".encode())
                n_turns, formatted = n_turns + 1, []
    if conversation is not None:
        yield summary()


def read_back(segments: DataFrame) -> DataFrame:
    """Digests of conversations, read from formatted segments alone.

    ``turns_sha256`` covers each turn's role and text, a line feed after either;
    ``loss_sha256`` covers the unescaped text that a model is trained on.
    """
    return (segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
            .select("conv_id", "text", "loss").mapInPandas(
                _read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
