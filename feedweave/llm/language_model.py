"""Language-model scores of whole documents.

Two models score every text as its lower-cased words and an end: a unigram
model over words as a base, and a causal self-attention model over subword ids.
How words go on after their first ids refines what the attention model expects:
the more often a word's beginning was seen, the more its own continuations count.

All counts come from all training documents: of words, of ids, of the classes
that follow each symbol, and of beginnings of words.
Documents are dealt into chunks once, and each chunk spells every distinct word
only once.  It sends its distinct items with their counts to the tasks that add
them up, and gets the sums back in the same order, so neither the vocabulary nor
the corpus is ever in one place.  The other attention weights are fitted on all
training documents too, in tasks whose weights are averaged several times.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.attention import CLASSES, CONTEXT, PAD, START, STEPS, SYMBOLS, Attention, assign
from feedweave.llm.blocks import partitions_for, split_batch
from feedweave.llm.chunks import gather
from feedweave.llm.planes import restore, squeeze
from feedweave.llm.words import mix, word_hashes, word_spans
from feedweave.session import shared_root
from feedweave.sources.tables import read_table

#: Small chunks are fitted on together, so that each task has about so many documents.
TASK_DOCUMENTS = 5000
#: How often the tasks' weights are averaged.
ROUNDS = 5
#: Weights are summed as whole multiples of 1 / UNIT, so the order of adding does not matter.
UNIT = 1 << 32
CHUNK_BYTES = 16 << 20
#: Texts are searched for words in runs of about so many bytes, which stay in a processor's cache.
READ_BYTES = 32 << 10
END_WORD = np.uint64(1)
#: Scores are rounded to so many places: the last ones depend on the processor.
DECIMALS = 3
#: For how many seen continuations the attention model's expectation counts.
EXPECTED = 2
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double, n_subwords long")
#: The arrays that ``Words`` is made of.
PARTS = {"sizes": np.int64, "distinct": np.uint64, "codes": np.int32, "spelling": np.int32, "lengths": np.int64}
SPELLED = "chunk int, doc_ids binary, held_out binary, " + ", ".join(f"{name} binary" for name in PARTS)
SENT = ["bucket", "chunk", "words", "word_counts", "beginnings", "beginning_counts"]


@cache
def subwords(path: str) -> tiktoken.Encoding:
    """The encoder of a file of byte-level BPE ranks, one for each process."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@cache
def opening_ids(path: str) -> np.ndarray:
    """Which ids begin a word: those that start with a space, and the end id."""
    encoder = subwords(path)
    return np.array([encoder.decode_single_token_bytes(i)[:1] == b" " for i in range(encoder.n_vocab)] + [True])


def spell(words: list[bytes], ranks: str) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each word has with a space before it, and the ids of all words."""
    encoder = subwords(ranks)
    ids = encoder.encode_to_numpy(b"".join(b" " + w for w in words).decode(), disallowed_special=()).astype(np.int64)
    begins = np.flatnonzero(opening_ids(ranks)[ids])
    if len(begins) != len(words):  # white space other than the separators of words was merged with a separator
        each = [encoder.encode_ordinary(" " + w.decode()) for w in words]
        return np.fromiter(map(len, each), np.int64, len(each)), np.array([i for word in each for i in word], np.int64)
    return np.diff(np.append(begins, len(ids))), ids


class Words:
    """The lower-cased words of texts and, after those of each text, one end.

    ``spelling`` holds the ids of each distinct word with a space before it, one
    word after another.  The end is spelled by the id after the last rank.
    ``beginnings`` are the distinct runs of ids that words begin with, and
    ``begun`` numbers the one up to each id of the spelling.
    """

    def __init__(self, texts: list[bytes], ranks: str) -> None:
        whole = b"".join(t + b"\n" for t in texts).lower()  # of bytes, A-Z alone
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        hashes, spans, sizes = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)]
        begin = first = 0
        while first < len(texts):  # short texts are read together
            last = max(first + 1, int(np.searchsorted(ends, begin + READ_BYTES, side="right")))
            raw = np.frombuffer(whole, np.uint8, int(ends[last - 1]) - begin, begin)
            found, stops = word_spans(raw), ends[first:last] - 1 - begin
            before = np.searchsorted(found[0], stops)
            hashes.append(np.insert(word_hashes(raw, *found), before, END_WORD))
            spans.append(np.insert(found, before, stops, axis=1) + begin)
            sizes.append(np.diff(before, prepend=0) + 1)
            begin, first = int(ends[last - 1]), last
        self.sizes = np.concatenate(sizes)
        self.distinct, self.codes = np.unique(np.concatenate(hashes), return_inverse=True)
        one = np.empty(len(self.distinct), np.int64)
        one[self.codes] = np.arange(len(self.codes))
        lengths, ids = spell(
            [whole[a:b] for a, b in np.concatenate(spans, axis=1)[:, one[self.distinct != END_WORD]].T.tolist()], ranks)
        end = np.flatnonzero(self.distinct == END_WORD)
        self.spelling = np.insert(ids, np.append(0, np.cumsum(lengths))[end], subwords(ranks).n_vocab)
        self.lengths = np.insert(lengths, end, 1)
        self.find_beginnings()

    @classmethod
    def stored(cls, row: dict[str, bytes]) -> Words:
        """The words whose arrays a row of ``spelled`` holds."""
        words = cls.__new__(cls)
        for name, kind in PARTS.items():
            setattr(words, name, restore(row[name], kind))
        words.find_beginnings()
        return words

    def find_beginnings(self) -> None:
        first = np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        nth = np.arange(len(first)) - first
        total = np.cumsum(mix((self.spelling + (nth << 32) + 1).astype(np.uint64)), dtype=np.uint64)
        self.opens = nth == 0
        self.beginnings, self.begun = np.unique(
            mix(total - np.where(first > 0, total[first - 1], np.uint64(0))), return_inverse=True)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """For each id of the texts its place in the spelling, and each text's number of ids."""
        places = gather(self.codes, self.lengths, np.arange(len(self.spelling), dtype=np.int32))
        ends = np.cumsum(self.lengths[self.codes])[np.cumsum(self.sizes) - 1]
        return places, np.diff(ends, prepend=0)


def deal(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order by bucket and the bounds of every bucket in it."""
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def count_chunk(row: dict, buckets: int) -> pa.RecordBatch:
    """A chunk's counts in training texts of its words and their beginnings, in a
    row for each bucket."""
    words, trained = Words.stored(row), ~restore(row["held_out"], bool)
    counts = np.bincount(words.codes, np.repeat(trained, words.sizes), len(words.distinct))
    spelled = np.repeat(counts, words.lengths)
    columns = {
        "bucket": pa.array(range(buckets), pa.int32()),
        "chunk": pa.array([row["chunk"]] * buckets, pa.int32())}
    for name, items, often in (("word", words.distinct, counts), (
            "beginning", words.beginnings, np.bincount(words.begun, spelled, len(words.beginnings)))):
        order, bounds = deal(items, buckets)
        parts = [order[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        columns[f"{name}s"] = pa.array([squeeze(items[p]) for p in parts], pa.binary())
        columns[f"{name}_counts"] = pa.array([squeeze(often[p].astype(np.int64)) for p in parts], pa.binary())
    return pa.RecordBatch.from_pydict({name: columns[name] for name in SENT})


def add_up(rows: pa.Table) -> pa.Table:
    """The sums over all chunks, for each chunk in the order that it sent."""
    def added(name: str) -> tuple[np.ndarray, pa.Array]:
        keys = [restore(x, np.uint64) for x in rows[f"{name}s"].to_pylist()]
        counts = np.concatenate([restore(x, np.int64) for x in rows[f"{name}_counts"].to_pylist()])
        distinct, codes = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(codes, counts, len(distinct)).astype(np.int64)
        return sums, pa.array([squeeze(s) for s in np.split(sums[codes], np.cumsum([len(k) for k in keys])[:-1])], pa.binary())

    (words, word_counts), (_, begun) = added("word"), added("beginning")
    n = rows.num_rows
    return pa.table({
        "chunk": rows["chunk"], "bucket": rows["bucket"], "word_counts": word_counts, "beginning_counts": begun,
        "total": pa.array([int(words.sum())] * n, pa.int64()), "distinct": pa.array([int((words > 0).sum())] * n, pa.int64())})


def joined(column: pa.ChunkedArray) -> np.ndarray:
    """The counts in the rows of a column, one after another."""
    return np.concatenate([restore(x, np.int64) for x in column.to_pylist()])


def counts_of(items: np.ndarray, answers: pa.ChunkedArray, buckets: int) -> np.ndarray:
    """The summed counts of a chunk's distinct items."""
    order, _ = deal(items, buckets)
    counts = np.empty(len(order), np.int64)
    counts[order] = joined(answers)
    return counts


def score_chunk(row: dict, sums: pa.Table, buckets: int, model: Attention, id_counts: np.ndarray,
                classes: np.ndarray, symbols: np.ndarray, ranks: str) -> pa.Table:
    """Both models' scores of a chunk's texts."""
    sums = sums.sort_by("bucket")
    words = Words.stored(row)
    counts = counts_of(words.distinct, sums["word_counts"], buckets)
    total, distinct = (sum(sums[c].to_pylist()) for c in ("total", "distinct"))
    starts = np.cumsum(words.sizes) - words.sizes
    base = np.add.reduceat(np.log10(counts + 1.0)[words.codes], starts) - words.sizes * np.log10(total + distinct + 1.0)
    known = np.add.reduceat((counts > 0)[words.codes].astype(np.int64), starts)

    begun = counts_of(words.beginnings, sums["beginning_counts"], buckets)[words.begun]
    whole = np.repeat(counts, words.lengths)
    id_counts = id_counts + 1.0
    in_class = np.bincount(classes, id_counts, CLASSES) + 1e-9
    inside = np.log(id_counts / in_class[classes])
    opening = np.bincount(classes, id_counts * opening_ids(ranks), CLASSES) / in_class
    places, lengths = words.places()
    score, bounds = [], np.concatenate(([0], np.cumsum(lengths)))
    for at in range(0, len(lengths), 256):
        sizes = lengths[at:at + 256]
        place, first = places[bounds[at]:bounds[at + len(sizes)]], np.cumsum(sizes) - sizes
        ids, opened = words.spelling[place], words.opens[place]
        # Texts start where a window's second half does, after padding, so no
        # window sees two texts.
        half = CONTEXT // 2
        room = half * (1 - (-sizes // half))
        begin = np.cumsum(room) - room + half
        cell = np.repeat(begin - first, sizes) + np.arange(len(ids))
        given, follow = np.full(room.sum(), PAD), np.zeros(room.sum(), np.int64)
        given[cell[1:]] = symbols[ids[:-1]]
        given[begin] = START
        follow[cell] = classes[ids]
        logs, opens_next = (x[cell].astype(float) for x in model.score(given, follow, opening))
        expected = np.exp(logs + inside[ids])
        # Either the word goes on with this id, or it ends and the attention model chooses among first ids.
        last = np.concatenate((place[:1], place[:-1]))
        seen, before = np.where(opened, whole[last], begun[place]), begun[last]
        seen[first] = before[first] = 0
        step = np.where(opened, opens_next, expected)
        chance = (seen + EXPECTED * step) / (before + EXPECTED) * np.where(opened, expected / opens_next, 1)
        score.append(np.add.reduceat(np.log10(chance), first))
    n = len(lengths)
    return pa.table({
        "doc_id": restore(row["doc_ids"], np.int64), "held_out": restore(row["held_out"], bool), "n_tokens": words.sizes, "n_known": known,
        "train_tokens": pa.array([total] * n, pa.int64()), "base_score": base, "score": np.round(np.concatenate(score), DECIMALS),
        "n_subwords": lengths})


def spell_chunk(docs: pa.Table, ranks: str) -> pa.Table:
    """A chunk's documents in one row: their ids, and the arrays of their words."""
    docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = Words(docs["text"].cast(pa.large_binary()).to_pylist(), ranks)
    arrays = {"doc_ids": docs["doc_id"].to_numpy(), "held_out": docs["held_out"].to_numpy()}
    arrays |= {name: getattr(words, name).astype(kind) for name, kind in PARTS.items()}
    return pa.table({"chunk": docs["chunk"][:1]} | {name: pa.array([squeeze(x)], pa.binary()) for name, x in arrays.items()})


def spelled(texts: DataFrame, count: int, ranks: str) -> DataFrame:
    """The words of ``count`` chunks of documents, kept so that no later step spells them again."""
    shared_root(texts.sparkSession)
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")).repartition(count, "chunk")
    return dealt.groupBy("chunk").applyInArrow(lambda docs: spell_chunk(docs, ranks), SPELLED).checkpoint()


def rows_in(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def training_ids(row: dict, values: np.ndarray | None = None) -> np.ndarray:
    """The ids of a chunk's training documents, one after another, or what
    ``values`` holds for each id; the last id ends each document."""
    sizes, codes, lengths, spelling = (restore(row[x], PARTS[x]) for x in ("sizes", "codes", "lengths", "spelling"))
    return gather(codes[np.repeat(~restore(row["held_out"], bool), sizes)], lengths,
                  spelling if values is None else values[spelling])


def add_arrays(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` whole numbers that ``work`` makes of each partition."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(batches)
        places = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"place": places, "number": found[places]})

    sums = rows.mapInArrow(send, "place long, number long").groupBy("place").agg(F.sum("number").alias("number")).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["place"].to_numpy()] = sums["number"].to_numpy()
    return total


def count_ids(rows: DataFrame, ranks: str) -> np.ndarray:
    """How often each id occurs in all training documents."""
    size = subwords(ranks).n_vocab + 1

    def work(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.bincount(training_ids(row), minlength=size) for row in rows_in(batches)), np.zeros(size, np.int64))

    return add_arrays(rows, work, size)


def steps_of(row: dict, classes: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each id of a chunk's training documents, and the id's class."""
    both = np.stack([symbols, classes], axis=1).astype(np.int16)
    both[-1, 0] = START  # after the end of a document the next one starts
    after, follow = training_ids(row, both.view(np.int32)[:, 0]).view(np.int16).reshape(-1, 2).T
    return np.concatenate(([np.int16(START)], after[:-1]))[:len(after)], np.ascontiguousarray(follow)


def count_pairs(rows: DataFrame, classes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """How often each class follows each symbol in all training documents."""
    size = (SYMBOLS + 2) * CLASSES

    def work(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(size, np.int64)
        for row in rows_in(batches):
            given, follow = steps_of(row, classes, symbols)
            total += np.bincount(given.astype(np.int32) * CLASSES + follow, minlength=size)
        return total

    return add_arrays(rows, work, size).reshape(-1, CLASSES)


def learn(chunks: DataFrame, ranks: str, task_documents: int) -> tuple[Attention, np.ndarray, np.ndarray, np.ndarray]:
    """The attention model, and the count, class and symbol of each id, from the
    training documents of all chunks.

    Tasks start each round from the mean of their weights, and go on through their documents.
    """
    id_counts = count_ids(chunks, ranks)
    classes, symbols = assign(id_counts)
    model = Attention()
    model.guess(count_pairs(chunks, classes, symbols))
    dealt = chunks.coalesce(max(1, int(id_counts[-1]) // task_documents))
    for turn in range(ROUNDS):
        def train(batches: Iterator[pa.RecordBatch], turn: int = turn) -> np.ndarray:
            steps = [steps_of(row, classes, symbols) for row in rows_in(batches)]
            given, follow = (np.concatenate([np.zeros(0, np.int16), *part])
                             for part in (zip(*steps, strict=True) if steps else ((), ())))
            if not len(given):
                return np.zeros(0, np.int64)
            model.train(given, follow, turn, ROUNDS)
            return np.rint(np.append(model.fitted(), 1).astype(float) * UNIT).astype(np.int64)

        sums = add_arrays(dealt, train, len(model.fitted()) + 1)
        if sums[-1]:
            model.take(sums[:-1] / sums[-1])
    return model, id_counts, classes, symbols


def fit(docs: DataFrame, ranks: str,
        sample_documents: int = TASK_DOCUMENTS) -> tuple[Attention, np.ndarray, np.ndarray, np.ndarray]:
    """The attention model of all the documents, and the count, class and symbol of each id.

    ``sample_documents`` says how many of them each task fits on; none is left out.
    """
    texts = docs.select("doc_id", "text", F.lit(False).alias("held_out"))
    return learn(spelled(texts, partitions_for(texts, CHUNK_BYTES), ranks), ranks, sample_documents)


def score_documents(docs: DataFrame, held_out: Column, ranks: str, sample_documents: int = TASK_DOCUMENTS) -> DataFrame:
    """Both log10 probabilities of each text's lower-cased words and its end.

    Documents where ``held_out`` is true are scored but not learned from; all
    others are, about ``sample_documents`` in each task.  A null text is an empty
    one: its only token is the end.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    count = partitions_for(texts, CHUNK_BYTES)
    chunks = spelled(texts, count, ranks)
    model, id_counts, classes, symbols = learn(chunks, ranks, sample_documents)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_in(batches):
            yield count_chunk(row, count)

    def score(rows: pa.Table, sums: pa.Table) -> pa.Table:
        return score_chunk(rows.to_pylist()[0], sums, count, model, id_counts, classes, symbols, ranks)

    sums = chunks.mapInArrow(
        send, "bucket int, chunk int, words binary, word_counts binary, beginnings binary, beginning_counts binary",
    ).repartition(count, "bucket").groupBy("bucket").applyInArrow(
        add_up, "chunk int, bucket int, word_counts binary, beginning_counts binary, total long, distinct long")
    return chunks.repartition(count, "chunk").groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(score, SCHEMA)


def document_likelihood(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score every document; a seventh of the ids is held out from learning."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, tables_dir, "documents"), held_out, ranks)
