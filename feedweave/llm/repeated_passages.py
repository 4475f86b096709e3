"""Exact removal of passages that an earlier document already holds.

Every byte inside a string of ``length`` bytes that also starts in a document
with a smaller id is removed.  Prefix-free parsing keeps this affordable for a
large, repetitive corpus:

1. Parse.  A rolling hash over 20 bytes sets the triggers: each string of
   ``length`` bytes belongs to the trigger with the lowest hash inside it, and
   the neighbouring strings of one trigger form a phrase.  Phrases overlap, so
   every such string lies in exactly one phrase as a whole, and equal passages
   are cut into equal phrases wherever they stand.
2. Triggers that only one document has cannot be in a shared string.  Most
   text drops out here, for eight bytes a trigger.
3. Dictionary.  Of the other phrases each distinct one is sent once from each
   chunk of documents, with the smallest and largest id that it occurs in.  A
   suffix array of the phrases with a common trigger, sorted by the first
   ``length`` bytes, puts equal strings side by side.  Together with the
   documents of the parse it tells the first document of every string.
4. The answers go back to the chunks, whose documents drop what they may not keep.

Phrases with a trigger that a large share of the chunks has are cut again, by the lowest value of
a second hash inside each string, and both hashes together choose the task.  Documents are dealt into chunks of a bounded size
once; all steps use that one exchange, and lost tasks are rebuilt from it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.llm.blocks import partitions_for, whole_texts
from feedweave.llm.chunks import gather
from feedweave.llm.planes import restore, squeeze
from feedweave.llm.words import mix, window_hashes
from feedweave.sources.tables import read_table

LENGTH, TRIGGER = 50, 20
CHUNK_BYTES = 8 << 20
#: A trigger is common if at least one in so many chunks has it.
COMMON = 2
HASHED_BYTES = 1 << 18
#: Bytes of phrases whose strings are sorted together; more only if one key has more.
SORTED_BYTES = 1 << 20
SECOND_HASH = np.uint64(0x5851F42D4C957F2D)
ENTRY = np.dtype([("key", "u8"), ("phrase", "u8"), ("first", "i8"), ("last", "i8"), ("offset", "i4"), ("size", "i4")])
ANSWER = np.dtype([("phrase", "u8"), ("first", "i8"), ("low", "i4"), ("high", "i4")])
KEPT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def parse(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of one text: first and last start of their strings, their
    trigger's hash and their own hash."""
    count, span = len(raw) - length + 1, length - TRIGGER + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    least = lowest(window_hashes(raw, TRIGGER), span)
    begins = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    sizes = np.diff(np.append(begins, count))
    pieces = -(-sizes // span)  # only periodic text has longer runs
    if pieces.max() > 1:
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begins = np.repeat(begins, pieces) + nth * span
    ends = np.append(begins[1:], count) - 1
    whole = window_hashes(raw, length)
    own = mix(whole[begins] * np.uint64(3) + whole[ends] * np.uint64(5) + (ends - begins).astype(np.uint64))
    return begins, ends, least[begins], own


def lowest(hashes: np.ndarray, span: int) -> np.ndarray:
    """The lowest of each ``span`` neighbouring values."""
    width = 1
    while width < span:
        step = min(width, span - width)
        hashes, width = np.minimum(hashes[:-step], hashes[step:]), width + step
    return hashes


class Chunk:
    """The texts of a chunk as one array of bytes, with all their phrases."""

    def __init__(self, docs: pa.Table, length: int) -> None:
        texts = docs["text"].cast(pa.large_binary()).combine_chunks()
        texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
        self.ids = docs["doc_id"].to_numpy()
        self.raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        self.bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        found = [parse(self.raw[a:b], length) for a, b in zip(self.bounds[:-1], self.bounds[1:], strict=True)]
        sizes = [len(x[0]) for x in found]
        self.begins, self.ends, self.triggers, self.phrases = (np.concatenate(x) for x in zip(*found, strict=True))
        self.row = np.repeat(np.arange(len(self.ids)), sizes)
        self.begins, self.ends = self.begins + self.bounds[self.row], self.ends + self.bounds[self.row]


def groups_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal values side by side, and where each group starts."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    return order, np.flatnonzero(np.concatenate((ranked[:1] == ranked[:1], ranked[1:] != ranked[:-1])))


def is_in(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def joined(column: pa.ChunkedArray, kind: np.dtype | type) -> tuple[np.ndarray, list[int]]:
    """The arrays of a column, one after another, and their lengths."""
    arrays = [restore(x, kind) for x in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *arrays]), [len(a) for a in arrays]


def by_bucket(buckets: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """An order by bucket and the bounds of every bucket in it."""
    order = np.argsort(buckets, kind="stable")
    return order, np.searchsorted(buckets[order], np.arange(count + 1))


def own_triggers(docs: pa.Table, length: int, buckets: int) -> pa.Table:
    """The distinct triggers of a chunk, in a row for each bucket."""
    triggers = np.unique(Chunk(docs, length).triggers)
    order, bounds = by_bucket((triggers % np.uint64(buckets)).astype(np.int64), buckets)
    rows = [(b, squeeze(triggers[order[lo:hi]])) for b, (lo, hi) in
            enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if lo < hi]
    return pa.table({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                     "chunk": pa.array([docs["chunk"][0].as_py()] * len(rows), pa.int32()),
                     "triggers": pa.array([t for _, t in rows], pa.binary())})


def shared_triggers(rows: pa.Table, all_chunks: int) -> pa.Table:
    """For each chunk its triggers that another chunk has too, the common ones apart."""
    triggers, sizes = joined(rows["triggers"], np.uint64)
    chunks = np.repeat(rows["chunk"].to_numpy(), sizes)
    order, starts = groups_of(triggers)
    sizes = np.diff(np.append(starts, len(order)))
    often = np.empty(len(order), np.int64)
    often[order] = np.repeat(sizes, sizes)
    out = {"chunk": [], "shared": [], "common": []}
    for chunk in np.unique(chunks[often > 1]):
        mine = chunks == chunk
        out["chunk"].append(chunk)
        common = COMMON * often >= all_chunks
        out["shared"].append(squeeze(triggers[mine & (often > 1) & ~common]))
        out["common"].append(squeeze(triggers[mine & (often > 1) & common]))
    return pa.table({"chunk": pa.array(out["chunk"], pa.int32()), "shared": pa.array(out["shared"], pa.binary()),
                     "common": pa.array(out["common"], pa.binary())})


def dictionary(docs: pa.Table, answers: pa.Table, length: int, buckets: int) -> pa.Table:
    """The distinct phrases of a chunk whose trigger other documents have."""
    none = pa.table({"bucket": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()),
                     "entries": pa.array([], pa.binary()), "bytes": pa.array([], pa.binary())})
    if not docs.num_rows:
        return none
    chunk = Chunk(docs, length)
    if not len(chunk.triggers):
        return none
    ids = chunk.ids[chunk.row]
    order, starts = groups_of(chunk.triggers)
    several = np.minimum.reduceat(ids[order], starts) < np.maximum.reduceat(ids[order], starts)
    shared, common = (np.sort(joined(answers[c], np.uint64)[0]) for c in ("shared", "common"))
    wanted = np.flatnonzero(is_in(chunk.triggers, np.union1d(chunk.triggers[order[starts[several]]],
                                                             np.union1d(shared, common))))
    if not len(wanted):
        return none
    order, starts = groups_of(chunk.phrases[wanted])
    one = wanted[order[starts]]
    entries = np.zeros(len(one), ENTRY)
    entries["key"], entries["phrase"] = chunk.triggers[one], chunk.phrases[one]
    entries["first"] = np.minimum.reduceat(ids[wanted[order]], starts)
    entries["last"] = np.maximum.reduceat(ids[wanted[order]], starts)
    entries["size"] = chunk.ends[one] - chunk.begins[one] + length
    begins = chunk.begins[one]
    split = is_in(entries["key"], common)
    if split.any():
        cut, starts = cut_again(chunk.raw, entries[split], begins[split], length)
        entries, begins = np.concatenate((entries[~split], cut)), np.concatenate((begins[~split], starts))
    order, bounds = by_bucket((entries["key"] % np.uint64(buckets)).astype(np.int64), buckets)
    rows = []
    for b, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if lo < hi:
            some = order[lo:hi]
            rows.append((b, squeeze(entries[some]), squeeze(slices(chunk.raw, begins[some], entries["size"][some]))))
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                     "chunk": pa.array([docs["chunk"][0].as_py()] * len(rows), pa.int32()),
                     "entries": pa.array([r[1] for r in rows], pa.binary()),
                     "bytes": pa.array([r[2] for r in rows], pa.binary())})


def cut_again(raw: np.ndarray, entries: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut phrases where the lowest second hash inside their strings changes.

    Equal strings have an equal one, so they still meet."""
    counts = entries["size"] - length + 1
    owner = np.repeat(np.arange(len(entries)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    second = np.empty(len(raw) - length + 1, np.uint64)
    for at in range(0, len(second), HASHED_BYTES):  # in parts, as each step needs several arrays of this length
        part = raw[at:at + HASHED_BYTES + length - 1]
        second[at:at + HASHED_BYTES] = lowest(mix(window_hashes(part, TRIGGER) ^ SECOND_HASH), length - TRIGGER + 1)
    second = second[begins[owner] + offset]
    first = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (second[1:] != second[:-1]))))
    cut = entries[owner[first]]
    cut["offset"], cut["size"] = offset[first], np.diff(np.append(first, len(owner))) + length - 1
    cut["key"] = mix(cut["key"] + second[first] * np.uint64(3))
    return cut, begins[owner[first]] + offset[first]


def slices(raw: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Parts of an array, one after another."""
    sizes = sizes.astype(np.int64)
    ends = np.cumsum(sizes)
    return raw[np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def spans(words: np.ndarray, first: np.ndarray, places: np.ndarray, raw: np.ndarray,
          length: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of strings with the same first document inside phrases, which are
    ordered by key, and how many runs each phrase has."""
    counts = words["size"].astype(np.int64) - length + 1
    # Suffixes of phrases that share their key with another phrase, sorted by their first bytes.
    new_key = np.concatenate(([True], words["key"][1:] != words["key"][:-1], [True]))
    mixed = ~(new_key[:-1] & new_key[1:])
    strings = np.where(mixed, counts, 1)
    owner = np.repeat(np.arange(len(words)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    earliest = first[owner]
    suffix = np.flatnonzero(mixed[owner])
    if len(suffix):
        at = places[owner[suffix]] + within[suffix]
        eight = np.ndarray((len(raw) - 7,), ">u8", raw, strides=(1,))  # the eight bytes from each place on
        columns = [eight[at + min(i, length - 8)].astype(np.uint64) for i in range(0, length, 8)]
        ranked = np.lexsort(columns[::-1])
        new = np.zeros(len(ranked), bool)
        new[0] = True
        for column in columns:
            new[1:] |= column[ranked[1:]] != column[ranked[:-1]]
        begins = np.flatnonzero(new)
        least = np.minimum.reduceat(earliest[suffix][ranked], begins)
        earliest[suffix[ranked]] = np.repeat(least, np.diff(np.append(begins, len(ranked))))
    # Neighbouring strings with the same first document make one answer.
    turn = np.flatnonzero(np.concatenate(([True], (owner[1:] != owner[:-1]) | (earliest[1:] != earliest[:-1]))))
    answers = np.zeros(len(turn), ANSWER)
    ends, of = np.append(turn[1:], len(owner)) - 1, owner[turn]
    answers["phrase"], answers["first"] = words["phrase"][of], earliest[turn]
    answers["low"] = words["offset"][of] + within[turn]
    answers["high"] = answers["low"] + np.where(mixed[of], ends - turn, counts[of] - 1)
    return answers, np.bincount(of, minlength=len(words))


def first_documents(rows: pa.Table, length: int) -> pa.Table:
    """For each chunk, the first document of the strings in its phrases, where
    that is not the only one."""
    (entries, sizes), (raw, _) = joined(rows["entries"], ENTRY), joined(rows["bytes"], np.uint8)
    chunks = np.repeat(rows["chunk"].to_numpy(), sizes)
    places = np.cumsum(entries["size"], dtype=np.int64) - entries["size"]
    # One copy of each phrase, with the first document over all chunks.
    order, starts = groups_of(mix(entries["phrase"] + entries["offset"].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    word = np.empty(len(entries), np.int64)
    word[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    by_key, key_starts = groups_of(entries["key"][order[starts]])
    rank = np.empty(len(by_key), np.int64)
    rank[by_key] = np.arange(len(by_key))
    word, words = rank[word], entries[order[starts][by_key]]
    first = np.minimum.reduceat(entries["first"][order], starts)[by_key]
    places = places[order[starts][by_key]]
    # Strings only meet under one key, so a few keys at a time are enough to sort.
    before = (np.cumsum(words["size"], dtype=np.int64) - words["size"])[key_starts] // SORTED_BYTES
    edges = [*key_starts[np.flatnonzero(np.diff(before, prepend=-1))].tolist(), len(words)]
    found = [spans(words[lo:hi], first[lo:hi], places[lo:hi], raw, length)
             for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    answers, per_word = (np.concatenate(x) for x in zip(*found, strict=True))
    replies = gather(word, per_word, answers)
    to, last = (np.repeat(x, per_word[word]) for x in (chunks, entries["last"]))
    useful = replies["first"] < last
    replies, to = replies[useful], to[useful]
    numbers = np.unique(to)
    return pa.table({"chunk": pa.array(numbers, pa.int32()),
                     "answers": pa.array([squeeze(replies[to == n]) for n in numbers], pa.binary())})


def remove(docs: pa.Table, answers: pa.Table, length: int) -> pa.Table:
    """Cut the strings that start in an earlier document out of a chunk's texts."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    kinds = [pa.int64()] * 4 + [pa.binary()]
    if not docs.num_rows:
        return pa.table([pa.array([], k) for k in kinds], names)
    chunk, known = Chunk(docs, length), joined(answers["answers"], ANSWER)[0]
    known = known[np.argsort(known["phrase"], kind="stable")]
    low = np.searchsorted(known["phrase"], chunk.phrases)
    counts = np.searchsorted(known["phrase"], chunk.phrases, side="right") - low
    at = np.repeat(np.arange(len(low)), counts)
    reply = known[np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(at))]
    earlier = reply["first"] < chunk.ids[chunk.row[at]]
    at, reply = at[earlier], reply[earlier]
    change = np.zeros(len(chunk.raw) + 1, np.int32)
    np.add.at(change, chunk.begins[at] + reply["low"], 1)
    np.add.at(change, chunk.begins[at] + reply["high"] + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for doc_id, a, b in zip(chunk.ids.tolist(), chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist(), strict=True):
        cut = gone[a:b]
        spans = int((cut[1:] & ~cut[:-1]).sum() + cut[:1].sum())
        rows.append((doc_id, b - a, int(cut.sum()), spans, chunk.raw[a:b][~cut].tobytes() if spans else chunk.raw[a:b].tobytes()))
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document's size, removed bytes and runs, and the ``kept`` bytes.

    A null text is an empty one; texts shorter than ``length`` bytes stay as
    they are.  Rows with one ``doc_id`` do not affect each other.  A cut may
    fall inside a character, so ``kept`` is binary.
    """
    texts = whole_texts(docs)
    count = partitions_for(texts, CHUNK_BYTES)
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int")).repartition(count, "chunk")

    def triggers(rows: pa.Table) -> pa.Table:
        return own_triggers(rows, length, count)

    def phrases(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return dictionary(rows, answers, length, count)

    def shared_by(rows: pa.Table) -> pa.Table:
        return shared_triggers(rows, count)

    def firsts(rows: pa.Table) -> pa.Table:
        return first_documents(rows, length)

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return remove(rows, answers, length)

    shared = dealt.groupBy("chunk").applyInArrow(triggers, "bucket int, chunk int, triggers binary").groupBy(
        "bucket").applyInArrow(shared_by, "chunk int, shared binary, common binary")
    known = dealt.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        phrases, "bucket int, chunk int, entries binary, bytes binary").groupBy("bucket").applyInArrow(
        firsts, "chunk int, answers binary")
    return dealt.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(cut, KEPT_SCHEMA)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when earlier passages of 50 bytes are removed."""
    return remove_repeated(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
