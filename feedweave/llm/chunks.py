"""Encoding many texts by encoding each distinct space-separated chunk once.

Tokenizers never merge across certain places, such as before the space in
front of a word.  Texts are cut there, Arrow numbers the distinct chunks of a
block, and only chunks that the process has not met lately are encoded.
"""

from __future__ import annotations

import gc
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Code points that Unicode keeps free of characters, then private ones; the first that a block lacks separates chunks.
SEPARATORS = [*range(0xFDD0, 0xFDF0), *range(0xF0000, 0xF1000)]
#: New chunks that are encoded together.
AT_ONCE = 20_000


def separator_for(texts: pa.Array) -> str:
    """A character that none of the texts holds."""
    for code in SEPARATORS:
        if not pc.any(pc.match_substring(texts, chr(code))).as_py():
            return chr(code)
    raise ValueError("the texts use every separator")


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, which goes through all the
    small lists of ids again and again and never finds one."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def strings(values: pa.Array, mark: str) -> list[str]:
    """The values as Python strings, none of which holds ``mark``; joined and
    split at once, which is much faster than one by one."""
    if not len(values):
        return []
    one = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pc.binary_join(one, mark)[0].as_py().split(mark)


def gather(codes: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Concatenate the value runs numbered by ``codes``; run i has
    ``lengths[i]`` values and the runs lie one after another."""
    starts = np.cumsum(lengths) - lengths
    counts = lengths[codes]
    ends = np.cumsum(counts)
    return values[np.repeat(starts[codes] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]


#: All encoders of the process.
ENCODERS: weakref.WeakSet[ChunkEncoder] = weakref.WeakSet()


def forget_chunks() -> None:
    """Free the chunks that all encoders of the process remember."""
    for encoder in ENCODERS:
        encoder.young, encoder.old = {}, {}


class ChunkEncoder:
    """Encodes blocks of texts as 32-bit ids.

    ``cut(text, separator)`` puts the separator at each place where a text
    may be cut, ``plain`` says which texts can be cut before every space
    instead, and ``encode(chunks)`` gives each chunk's ids as bytes.
    """

    def __init__(self, cut: Callable[[str, str], str], plain: Callable[[pa.Array], np.ndarray],
                 encode: Callable[[list[str]], list[bytes]], keep: int = 350_000) -> None:
        self.cut, self.plain, self.encode, self.keep = cut, plain, encode, keep
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        ENCODERS.add(self)

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        """Ids of distinct chunks.  Memory is bounded: when ``keep`` chunks are
        held, those not met since the last time it was full are forgotten."""
        if len(self.young) > self.keep:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        found = list(map(young.get, chunks))
        missing = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            if (ids := old.get(chunks[i])) is None:
                missing.append(i)
            else:
                found[i] = young[chunks[i]] = ids
        for start in range(0, len(missing), AT_ONCE):
            some = missing[start:start + AT_ONCE]
            for i, ids in zip(some, self.encode([chunks[i] for i in some]), strict=True):
                found[i] = ids
                if len(chunks[i]) <= 40:
                    young[chunks[i]] = ids
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offsets at which each text's begin."""
        mark = separator_for(texts)
        plain = self.plain(texts)
        cut = pc.replace_substring(texts, " ", mark + " ")
        if not plain.all():
            cut = pa.array([c if p else self.cut(t, mark) for c, t, p in
                            zip(cut.to_pylist(), texts.to_pylist(), plain, strict=True)], pa.string())
        pieces = pc.split_pattern(cut, mark)
        numbered = pieces.flatten().dictionary_encode()
        codes = numbered.indices.to_numpy()
        with no_cycle_search():
            ids = self._look_up(strings(numbered.dictionary, mark))
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = gather(codes, lengths, np.frombuffer(b"".join(ids), np.int32))
        ends = np.concatenate(([0], np.cumsum(lengths[codes])))
        return flat, ends[np.concatenate(([0], np.cumsum(pc.list_value_length(pieces).to_numpy())))]
