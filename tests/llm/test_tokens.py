"""Token files and encoders against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedweave.llm.blocks import map_blocks, whole_texts
from feedweave.llm.byte_bpe import byte_bpe
from feedweave.llm.packed_ids import Segment, pack, read_corpus, unpack, write_corpus, write_segment
from feedweave.llm.piece_bpe import round_trip


def model_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_packing(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 20_001)
    assert (unpack(pack(ids, bits), bits, len(ids)) == ids).all()
    segment = Segment(write_segment(np.array([5, 9]), np.array([1, 20_000]), ids, bits))
    assert (segment.ids(8190, 16_400) == ids[8190:16_400]).all()


def test_packed_corpus(spark, docs, texts, scratch):
    write_corpus(docs, scratch, model_file("byte_bpe_50k.json"), end_id=2)
    got = {r.doc_id: r for r in read_corpus(spark, scratch).collect()}
    tokenizer, start = Tokenizer.from_file(model_file("byte_bpe_50k.json")), 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert got[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_added_tokens_inside_texts():
    # Made up for the test: texts that quote a tokenizer's own end mark.
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b", "<|endoftext", "one two"]
    ids, offsets = byte_bpe(model_file("byte_bpe_50k.json"))(pa.array(texts))
    tokenizer = Tokenizer.from_file(model_file("byte_bpe_50k.json"))
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        assert ids[start:end].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_other_work_frees_what_encoders_remember(spark, docs):
    """Made-up tasks tell how much the encoders of their process remember."""
    def remembered(encodes):
        def work(block):
            encode = byte_bpe(path)
            before = len(encode.young) + len(encode.old)
            encode(block.column("text"))
            return [[before]]

        return [r.n for r in map_blocks(whole_texts(docs).coalesce(1), work, "n long", encodes=encodes).collect()][0]

    path = model_file("byte_bpe_50k.json")
    remembered(True)
    assert remembered(True) > 0
    assert remembered(False) == 0


def test_piece_round_trip(docs, texts):
    model = SentencePieceProcessor(model_file=model_file("piece_bpe_32k.model"))
    got = {r.doc_id: r for r in round_trip(docs, model_file("piece_bpe_32k.model")).collect()}
    for doc_id, text in texts.items():
        ids = model.encode(text or "")
        assert got[doc_id].n_tokens == len(ids)
        assert got[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_empty_tables(spark, no_docs, scratch):
    write_corpus(no_docs, scratch, model_file("byte_bpe_50k.json"), end_id=2)
    assert read_corpus(spark, scratch).count() == 0
    assert round_trip(no_docs, model_file("piece_bpe_32k.model")).count() == 0
