"""Grouping rare spellings of a word under its common form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  A word's form is its most frequent near word, if that is much more
frequent; following forms leads to the word's root.

1. Words are counted inside the tasks first, so a common word costs one row a task.
2. An edit leaves one half of a word as it is.  So words meet by their first
   and by their last half, in groups that fit a task.  Halves that very many
   words share are split again: the edit then spares a half of what is left.
3. Each task indexes its words (``word_index``), matches a half exactly and goes on
   across the other half with one error.
4. Roots are found by doubling: each round follows twice as many forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.blocks import whole_texts
from feedweave.llm.word_index import WordIndex
from feedweave.session import shared_root
from feedweave.sources.tables import spread_over_cores

#: A-Z as a-z; other capitals stay.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
LETTERS = "a-zÀ-ÿ"
#: Distinct words that a task holds before it passes their counts on.
HELD_WORDS = 500_000
#: Characters of a text that are cut into words at once.
PIECE = 4 << 20
TASK_WORDS = 40_000
GROUP_WORDS = 20_000


def pieces(text: str) -> Iterator[str]:
    """Parts of a long text that end where no word goes on."""
    start = 0
    while len(text) - start > PIECE:
        gap = re.compile(f"[^{LETTERS}]").search(text, start + PIECE)
        if gap is None:
            break
        yield text[start:gap.end()]
        start = gap.end()
    yield text[start:]


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = re.compile(f"[{LETTERS}]{{{least_letters},}}").findall, Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                for piece in pieces(text.as_py().translate(LOWER).decode()):
                    held.update(find(piece))
                if len(held) > HELD_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64())})

    rows = spread_over_cores(whole_texts(docs)).mapInArrow(count, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def groups_of(words: DataFrame, least_letters: int) -> DataFrame:
    """Each word once for every group in which it may meet a near word.

    ``size`` is the length of the shorter word of a pair.  Words of a group
    agree in their first ``head`` and their last ``tail`` letters; ``mirrored``
    groups agree in their first half, the others in their last.
    """
    length = F.char_length("word")
    sized = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(
        F.col("size") >= least_letters)
    half, none = F.floor(F.col("size") / 2).cast("int"), F.lit(0)
    sides = F.array(F.struct(F.lit(True).alias("mirrored"), half.alias("head"), none.alias("tail")),
                    F.struct(F.lit(False).alias("mirrored"), none.alias("head"), (F.col("size") - half).alias("tail")))
    return sized.select("*", F.inline(sides))


def group_key() -> Column:
    """What the words of a group have in common."""
    shared = F.struct("mirrored", "size", "head", "tail", F.left("word", "head").alias("first"),
                      F.when(F.col("tail") > 0, F.right("word", "tail")).alias("last"))
    return F.xxhash64(shared)


def split_groups(rows: DataFrame) -> DataFrame:
    """Halve the part in which the words of a group may differ."""
    rest = F.col("size") - F.col("head") - F.col("tail")
    first = F.floor(rest / 2).cast("int")
    halves = F.array(F.struct((F.col("head") + first).alias("head"), F.col("tail").alias("tail")),
                     F.struct(F.col("head").alias("head"), (F.col("tail") + rest - first).alias("tail")))
    return rows.withColumn("half", F.explode(halves)).withColumns({"head": F.col("half.head"), "tail": F.col("half.tail")}).drop("half")


def near_in_tasks(rows: DataFrame) -> DataFrame:
    """Both directions of all near pairs within groups, with the near word's count."""
    def search(table: pa.Table) -> pa.Table:
        mirrored = table["mirrored"][0].as_py()
        asked = table.filter(pc.equal(pc.utf8_length(table["word"]), table["size"]))["word"].unique()
        one_each = table.select(["word", "n"]).group_by("word").aggregate([("n", "min")])
        words, counts = one_each["word"].combine_chunks(), one_each["n_min"].combine_chunks()
        index = WordIndex(pc.utf8_reverse(words) if mirrored else words)
        queries = pc.index_in(asked, words).to_numpy(zero_copy_only=False).astype("int64")
        half = index.lengths[queries] // 2
        found = index.one_edit_apart(queries, half if mirrored else index.lengths[queries] - half, mirrored)
        a, b = map(pa.array, found)
        return pa.table({"word": pa.chunked_array([words.take(a), words.take(b)]),
                         "near": pa.chunked_array([words.take(b), words.take(a)]),
                         "near_n": pa.chunked_array([counts.take(b), counts.take(a)])})

    tasks = F.ceil(F.count("*") / TASK_WORDS)
    number = max(1, rows.agg(tasks.alias("tasks")).first()["tasks"])
    task = F.pmod("key", F.lit(number)) * 2 + F.col("mirrored").cast("int")
    return rows.select("word", "n", "size", "mirrored", task.alias("task")).groupBy("task").applyInArrow(
        search, "word string, near string, near_n long")


def near_words(words: DataFrame, least_letters: int, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of near words, each once a direction."""
    rows, found = groups_of(words, least_letters).withColumn("key", group_key()), []
    while True:
        can_split = F.col("size") - F.col("head") - F.col("tail") > 1
        large = rows.where(can_split).groupBy("key").count().where(F.col("count") > group_words).select("key").checkpoint()
        if large.isEmpty():
            found.append(near_in_tasks(rows))
            break
        found.append(near_in_tasks(rows.join(large, "key", "left_anti")))
        rows = split_groups(rows.join(large, "key", "left_semi")).withColumn("key", group_key()).checkpoint()
    whole, *split = found
    if not split:
        return whole
    return whole.unionAll(reduce(DataFrame.unionAll, split).distinct())  # words of split groups may meet more than once


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: the last word reached from each word by way of ``form``.

    Counts grow tenfold or more with each form, so few rounds are needed."""
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """The words of all texts with their common forms.

    Words are runs of Latin letters with A-Z as a-z.  Those with at least
    ``least_letters`` letters and ``least_count`` occurrences give a row:
    ``word``, ``form`` (the near word with the largest count, the first in
    code-point order of several; null unless it occurs at least ``times`` as often),
    ``root``, ``n``, ``n_near`` (how many near words there are) and ``form_n``.

    Null and empty texts have no words, and a table without words gives no
    rows.  Repeated rows count as often as they occur.
    """
    shared_root(docs.sparkSession)
    words = count_words(docs, least_letters, least_count).checkpoint()
    best = near_words(words, least_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("near_n").alias("form_n"), F.min_by("near", F.struct(-F.col("near_n"), "near")).alias("form"))
    common = F.col("form_n") >= times * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")).checkpoint()
    return follow_forms(formed).select("word", "form", "root", "n", "n_near", "form_n")
