"""SentencePiece BPE encoding from a table of each prefix's last piece.

A text's BPE encoding is the only way to cut it into pieces so that every two
neighbours stay apart when merged on their own.  So each prefix of a text has
one last piece: the piece that ends there and fits the last piece of the
prefix before it.  An automaton finds all pieces in the text, the fitting ones
fill the table from left to right, and the ids are read off backwards.
NumPy does this for all new chunks of a block at once, one position at a time.

Chunks end where no piece reaches across, mostly in front of a space.
Characters that are in no piece become the ids of their UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from feedweave.llm.blocks import map_blocks, whole_texts
from feedweave.llm.chunks import ChunkEncoder
from feedweave.llm.lookup import IntTable
from feedweave.sources.tables import read_table, spread_over_cores

SPACE = "▁"
NEVER = (1 << 31) - 1
#: Leading, doubled or special spaces, which join into pieces of several spaces.
SPACE_RUN = re.compile(f"^ |  |{SPACE}")
RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceTable:
    """The pieces of a model, how each is merged, and which pairs merge."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
                   for i in range(size)]
        self.pieces = {model.id_to_piece(i): i for i in range(size) if not special[i]}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        scores = np.array([model.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.length = np.ones(size, np.int64)
        self.left, self.right = np.full(size, -1, np.int64), np.full(size, -1, np.int64)
        self.size = size
        pairs, neighbours = {}, {}
        steps, self.state_piece = {}, [-1]
        for piece, i in self.pieces.items():
            if not all(c in self.pieces for c in piece):
                raise ValueError(f"piece {i} has a character that is no piece")
            self.length[i] = len(piece)
            neighbours.update(((ord(a) << 21) | ord(b), 1) for a, b in zip(piece, piece[1:], strict=False))
            for k in range(1, len(piece)):
                a, b = self.pieces.get(piece[:k]), self.pieces.get(piece[k:])
                if a is not None and b is not None:
                    pairs[a * size + b] = self.rank[i]
            if len(piece) == 1:
                self.rank[i] = -1
                self._add(piece, i, steps)
            elif (last := self._last_merge(piece)) is not None:
                self.left[i], self.right[i] = last
                self._add(piece, i, steps)
        self.state_piece = np.array(self.state_piece, np.int64)
        self.steps, self.pairs = IntTable(steps, missing=0), IntTable(pairs, missing=NEVER)
        self.neighbours = IntTable(neighbours, missing=0)

    def _add(self, piece: str, i: int, steps: dict[int, int]) -> None:
        """Add a piece to the automaton, whose state 0 is the start; a step is
        a state and a character."""
        state = 0
        for c in piece:
            key = (state << 21) | ord(c)
            if key not in steps:
                steps[key] = len(self.state_piece)
                self.state_piece.append(-1)
            state = steps[key]
        self.state_piece[state] = i

    def matches(self, codes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pieces inside chunks: their last position and id.  The automaton
        runs from all positions at once."""
        at, state = np.arange(len(codes)), np.zeros(len(codes), np.int64)
        origin, ends, pieces = begin, [], []
        while len(at):
            state = self.steps.get((state << 21) | codes[at]).astype(np.int64)
            alive = state > 0
            at, state, origin = at[alive], state[alive], origin[alive]
            piece = self.state_piece[state]
            ends.append(at[piece >= 0])
            pieces.append(piece[piece >= 0])
            at = at + 1
            inside = at < len(codes)
            inside[inside] = begin[at[inside]] == origin[inside]
            at, state, origin = at[inside], state[inside], origin[inside]
        return np.concatenate(ends), np.concatenate(pieces)

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces whose merge completes ``piece``, or None if merging
        its characters ends in other pieces."""
        parts = list(piece)
        while len(parts) > 1:
            ranked = [(self.rank[i], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                      if (i := self.pieces.get(a + b)) is not None]
            if not ranked:
                return None
            k = min(ranked)[1]
            last = parts[k], parts[k + 1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return self.pieces[last[0]], self.pieces[last[1]]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which pairs of pieces remain as they are when merged on their own.

        The merges inside both pieces are undone from the last to the first;
        at no time may the two parts at the border merge earlier than the
        merge that was just undone.
        """
        apart, at = np.ones(len(left), bool), np.arange(len(left))
        limit = np.full(len(left), NEVER)
        while len(at):
            joined = self.pairs.get(left * self.size + right) < limit
            apart[at[joined]] = False
            a, b = self.rank[left], self.rank[right]
            going = ~joined & ((a >= 0) | (b >= 0))
            at, left, right, a, b = at[going], left[going], right[going], a[going], b[going]
            undo_left = a > b
            limit = np.where(undo_left, a, b + 1)
            left, right = np.where(undo_left, self.right[left], left), np.where(undo_left, right, self.left[right])
        return apart

    def encode(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, as bytes of 32-bit integers."""
        if not chunks:
            return []
        text = "".join(chunks)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(np.fromiter(map(len, chunks), np.int64, len(chunks)))
        if not len(codes):
            return [b""] * len(chunks)
        first = np.concatenate(([True], self.neighbours.get((codes[:-1] << 21) | codes[1:]) == 0))
        first[ends[ends < len(codes)]] = True
        begins = np.flatnonzero(first)
        begin = begins[np.cumsum(first) - 1]

        at, piece = self.matches(codes, begin)
        start = at - self.length[piece] + 1
        depth = at - begin[at]
        order = np.argsort(depth, kind="stable")
        at, piece, start = at[order], piece[order], start[order]
        bounds = np.flatnonzero(np.diff(depth[order], prepend=-1, append=NEVER))
        last = np.full(len(codes), -1, np.int64)
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            a, p, s = at[lo:hi], piece[lo:hi], start[lo:hi]
            fits = s == begin[a]
            inner = np.flatnonzero(~fits)
            fits[inner] = self.stay_apart(last[s[inner] - 1], p[inner])
            last[a[fits]] = p[fits]

        cut = np.zeros(len(codes), bool)
        here, floor = np.append(begins[1:], len(codes)) - 1, begins
        while len(here):
            cut[here] = True
            here = here - np.where(last[here] >= 0, self.length[last[here]], 1)
            here, floor = here[here >= floor], floor[here >= floor]
        tokens, places = last[cut], np.flatnonzero(cut)
        sizes = np.ones(len(tokens), np.int64)
        unknown = np.flatnonzero(tokens < 0)
        if len(unknown):
            spelled = {c: self.byte_ids[list(chr(c).encode())] for c in np.unique(codes[places[unknown]]).tolist()}
            spellings = [spelled[c] for c in codes[places[unknown]].tolist()]
            sizes[unknown] = [len(s) for s in spellings]
            is_byte = np.repeat(tokens < 0, sizes)
            tokens = np.repeat(tokens, sizes)
            tokens[is_byte] = np.concatenate(spellings)
        total = np.concatenate(([0], np.cumsum(sizes)))
        stops = (total[np.searchsorted(places, ends)] * 4).tolist()
        data = tokens.astype(np.int32).tobytes()
        return [data[a:b] for a, b in zip([0, *stops], stops, strict=False)]


@cache
def piece_bpe(path: str) -> tuple[SentencePieceProcessor, ChunkEncoder]:
    """The model and encoder of a model file, one for each process."""
    model = SentencePieceProcessor(model_file=path)
    table = PieceTable(model)

    def cut(text: str, mark: str) -> str:
        return mark.join(RUNS.findall((" " + text).replace(" ", SPACE))) if text else ""

    def plain(texts: pa.Array) -> np.ndarray:
        return np.array([bool(t) and SPACE_RUN.search(t) is None for t in texts.to_pylist()], bool)

    def encode(chunks: list[str]) -> list[bytes]:
        # Plain texts are cut before each space; their first chunk lacks the space that every text gets.
        return table.encode([c if c[:1] == SPACE else SPACE + c.lstrip(" ") if c else "" for c in chunks])

    return model, ChunkEncoder(cut, plain, encode)


#: The decimal text of each id with a comma, in fixed width; unused places are zero.
@cache
def decimals(size: int) -> np.ndarray:
    return np.array([f"{i}," for i in range(size)], "S8")


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every text and decode it again: number of ids, SHA-256 of the
    decimal ids joined by commas, and SHA-256 of the decoded text.

    Null and empty texts have no ids and decode to the empty text.
    """
    def work(block: pa.RecordBatch) -> list:
        model, encode = piece_bpe(model_file)
        ids, offsets = encode(block.column("text"))
        names, spans = decimals(model.get_piece_size()), list(zip(offsets[:-1], offsets[1:], strict=True))
        digests = []
        for a, b in spans:
            letters = names[ids[a:b]].view(np.uint8)
            digests.append(hashlib.sha256(letters[letters != 0][:-1].tobytes()).hexdigest())
        decoded = [hashlib.sha256(model.decode(ids[a:b].tolist()).encode()).hexdigest() if b > a
                   else hashlib.sha256(b"").hexdigest() for a, b in spans]
        return [block.column("doc_id"), np.diff(offsets), digests, decoded]

    return map_blocks(spread_over_cores(whole_texts(docs)), work,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", encodes=True)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 32,000-piece BPE model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_table(spark, tables_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
