"""Encoding with a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from feedweave.llm.chunks import ChunkEncoder

#: How byte-level BPE cuts a text before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space beside other white space: such texts are encoded in one piece.
SPACE_RUN = re.compile(r"\s (?:\s|\Z)")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: printable
    Latin-1 characters for themselves, the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@cache
def byte_bpe(path: str) -> ChunkEncoder:
    """The encoder of a tokenizer file, one for each process.

    A text that holds an added token, such as ``<|endoftext|>``, is encoded in
    one piece by the library, which finds these tokens before it cuts.
    """
    tokenizer = Tokenizer.from_file(path)
    if "ByteLevel" not in str(type(tokenizer.pre_tokenizer)) or tokenizer.normalizer is not None:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    tokenize, letters = tokenizer.model.tokenize, byte_letters()
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    whole = re.compile("|".join(map(re.escape, added)) or r"(?!)")
    known: dict[str, list[int]] = {}
    block = {"has_added": False}

    def new_word(part: str) -> list[int]:
        return [t.id for t in tokenize(part.encode().decode("latin-1").translate(letters))]

    def word(part: str) -> list[int]:
        if (ids := known.get(part)) is None:
            ids = new_word(part)
            if len(part) <= 12:
                if len(known) > 200_000:
                    known.clear()
                known[part] = ids
        return ids

    def ids_of(chunk: str) -> list[int]:
        if chunk.removeprefix(" ").isalpha():  # most chunks are one word, and are themselves remembered
            return new_word(chunk)
        if block["has_added"] and whole.search(chunk):
            return tokenizer.encode(chunk, add_special_tokens=False).ids
        return [i for part in PRE_TOKENS.findall(chunk) for i in word(part)]

    def encode(chunks: list[str]) -> list[bytes]:
        return [array("i", ids_of(c)).tobytes() for c in chunks]

    def plain(texts: pa.Array) -> np.ndarray:
        has_added = np.zeros(len(texts), bool)
        for content in added:
            has_added |= pc.match_substring(texts, content).to_numpy(zero_copy_only=False)
        block["has_added"] = has_added.any()
        return np.array([not SPACE_RUN.search(t) for t in texts.to_pylist()], bool) & ~has_added

    return ChunkEncoder(lambda text, mark: text, plain, encode)


def vocabulary_size(path: str) -> int:
    return Tokenizer.from_file(path).get_vocab_size()


