"""Chat formatting: conversations as token ids with a loss mask.

A conversation is rendered whole, each turn as
``<|turn|>role<|text|>text<|end|>``, and encoded once.  The three control
strings are tokens of their own, so no token reaches from one part into the
next.  The tokens' offsets then show, by binary search, which tokens lie in an
assistant's text; only those carry loss.

Control strings inside roles and texts are escaped: ``<`` before ``|``, or
before backslashes and ``|``, gets one more backslash after it, which
``unescape`` takes away again.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from feedweave.llm.blocks import map_blocks

TURN, TEXT, END = CONTROLS = "<|turn|>", "<|text|>", "<|end|>"
TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
ESCAPED = re.compile(r"<\\(\\*\|)")
SCHEMA = ("conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, "
          "loss_starts array<int>, loss_ends array<int>")


def escape(part: Column) -> Column:
    """Escape control strings in a column; null becomes the empty text."""
    return F.regexp_replace(F.coalesce(part, F.lit("")), r"<(\\*\|)", r"<\\$1")


def unescape(part: str) -> str:
    return ESCAPED.sub(r"<\1", part)


def render(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with all its turns as one text.

    Turns are ordered by ``turn``, nulls first, then by role and text.
    Repeated rows are repeated turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    parts = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.concat(
        F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_join(parts, "").alias("text"))


@cache
def chat_tokenizer(path: str) -> Tokenizer:
    """The tokenizer with the control strings as additional tokens."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(c, special=True, normalized=False) for c in CONTROLS])
    return tokenizer


def loss_tokens(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and one past the last token of each span that has tokens.

    Tokens and spans are in order; tokens of one character that was cut into
    several share its offsets.
    """
    first = np.searchsorted(ends, spans[:, 0], side="right")
    last = np.searchsorted(starts, spans[:, 1], side="left")
    return first[first < last], last[first < last]


def format_conversations(turns: DataFrame, tokenizer_file: str, trained_role: str = "assistant") -> DataFrame:
    """Format, encode and mask conversations given as rows of turns.

    ``loss_mask`` marks the tokens of the trained role's texts, and
    ``loss_starts`` and ``loss_ends`` are the characters that runs of such
    tokens cover, one run for each text that is not empty.  A conversation
    whose only row has neither role nor text is one empty turn.
    """
    def work(block: pa.RecordBatch) -> list:
        texts = block.column("text").to_pylist()
        rows = []
        for text, encoding in zip(texts, chat_tokenizer(tokenizer_file).encode_batch(
                texts, add_special_tokens=False), strict=True):
            spans = np.array([m.span(2) for m in TURNS.finditer(text) if unescape(m[1]) == trained_role],
                             np.int64).reshape(-1, 2)
            starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
            first, last = loss_tokens(starts, ends, spans[spans[:, 0] < spans[:, 1]])
            mask = np.zeros(len(starts), bool)
            for a, b in zip(first, last, strict=True):
                mask[a:b] = True
            rows.append((text, encoding.ids, mask.tolist(), starts[first], ends[last - 1]))
        return [block.column("conv_id"), *zip(*rows, strict=True)]

    return map_blocks(render(turns), work, SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold: their turns, and the text under
    the loss mask, both unescaped, as counts and SHA-256 digests."""
    def work(block: pa.RecordBatch) -> list:
        rows = []
        for text, starts, ends in zip(*(block.column(c).to_pylist() for c in
                                        ("formatted", "loss_starts", "loss_ends")), strict=True):
            turns = [(unescape(role), unescape(said)) for role, said in TURNS.findall(text)]
            learned = "".join(unescape(text[a:b]) for a, b in zip(starts, ends, strict=True))
            rows.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                         len(learned), digest(learned), len(text)))
        return [block.column("conv_id"), *zip(*rows, strict=True)]

    return map_blocks(formatted.select("conv_id", "formatted", "loss_starts", "loss_ends"), work,
                      "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                      "formatted_chars long", column="formatted")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
