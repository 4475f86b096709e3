"""An FM-index over a vocabulary that finds all words one edit apart.

The text is the vocabulary with a delimiter after each word.  Each word and
its delimiter form a ring, so that stepping back from a word's first letter
leads to its own delimiter.  Rotations of these rings are sorted once; from then on an
interval of ranks stands for all places where a string occurs, and one rank
query extends that string by a letter to the left.  For extensions to the right a
second index holds the words reversed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words searched together; bounds the memory of a search.
AT_ONCE = 8192


class WordIndex:
    """Rank intervals over distinct words, in NumPy."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(points, return_inverse=True)
        count, self.size = len(words), len(points) + len(words)
        ends = np.cumsum(self.lengths + 1) - 1
        self.starts = ends - self.lengths
        self.text = np.zeros(self.size, np.int64)
        is_letter = np.ones(self.size, bool)
        is_letter[ends] = False
        self.text[is_letter] = codes + 1
        after, before = np.arange(1, self.size + 1), np.arange(-1, self.size - 1)
        after[ends], before[self.starts] = self.starts, ends
        rank = self._sort(after)
        self.before = np.empty(self.size, np.int64)  # the letter before the rotation of each rank
        self.before[rank] = self.text[before]
        order = np.argsort(self.before, kind="stable")
        self.places = self.before[order] * (self.size + 1) + order
        self.word_at = np.empty(count, np.int64)  # rotations that begin with a delimiter come first
        self.word_at[rank[ends]] = np.arange(count)

    def _sort(self, after: np.ndarray) -> np.ndarray:
        """The rank of each rotation: sorted by a few letters, then by twice as many each time."""
        base, key, step, span = len(self.letters) + 1, self.text, after, 1
        while base ** (2 * span) < 2**62 // base:
            key, step, span = key * base**span + key[step], step[step], 2 * span
        rank = np.unique(key, return_inverse=True)[1]
        while rank.max(initial=-1) < self.size - 1:
            rank = np.unique(rank * self.size + rank[step], return_inverse=True)[1]
            step = step[step]
        return rank

    def extend(self, letters: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bounds of the intervals after a letter is put in front."""
        return np.searchsorted(self.places, letters * (self.size + 1) + bounds)

    def one_edit_apart(self, queries: np.ndarray, exact: np.ndarray, mirrored: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an indexed word and another one that it becomes by a
        replaced or an inserted letter outside its last ``exact`` letters.

        Each pair of words of one length is returned once, from the word with
        the smaller letter.  A letter that may be inserted at several places
        counts at the last one; in ``mirrored`` words that is the first.
        """
        found = [self._search(queries[i:i + AT_ONCE], exact[i:i + AT_ONCE], mirrored)
                 for i in range(0, len(queries), AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (queries, queries)

    def _search(self, word: np.ndarray, exact: np.ndarray, mirrored: bool) -> tuple[np.ndarray, np.ndarray]:
        left, bound = self.lengths[word], self.lengths[word] - exact
        low, high = np.zeros(len(word), np.int64), np.full(len(word), len(self.lengths))
        none = np.zeros(0, np.int64)
        edited, found = (none,) * 4, []
        while len(word) or len(edited[0]):
            # Words with an edit go on exactly; at their start they must meet the delimiter.
            w, l, a, b = edited
            letter = np.where(l > 0, self.text[self.starts[w] + l - 1], 0)
            a, b = self.extend(letter, a), self.extend(letter, b)
            alive = a < b
            done = alive & (l == 0)
            found.append((w[done], self.word_at[a[done]]))
            alive &= l > 0
            edited = w[alive], l[alive] - 1, a[alive], b[alive]
            # Words without one branch to every letter that occurs in front of their interval.
            free = left <= bound
            branches = self._branches(word[free], left[free], low[free], high[free], bound[free], mirrored)
            edited = tuple(np.concatenate(x) for x in zip(edited, *branches, strict=True))
            more = (left > 0) & (high - low > 1)  # an interval of one rank holds only the word itself
            word, left, low, high, bound = word[more], left[more], low[more], high[more], bound[more]
            letter = self.text[self.starts[word] + left - 1]
            low, high, left = self.extend(letter, low), self.extend(letter, high), left - 1
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (none, none)

    def _branches(self, word: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray,
                  bound: np.ndarray, mirrored: bool) -> list[tuple[np.ndarray, ...]]:
        several = high - low > 1
        word, left, low, high, bound = word[several], left[several], low[several], high[several], bound[several]
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        low, high = spans // (self.size + 1), spans % (self.size + 1)
        sizes = high - low
        rows = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        base = len(self.letters) + 1
        pairs = np.unique(np.repeat(np.arange(len(spans)), sizes) * base + self.before[rows])
        pairs = pairs[pairs % base > 0]
        span, letter = pairs // base, pairs % base
        a, b = self.extend(letter, low[span]), self.extend(letter, high[span])
        counts = np.bincount(span, minlength=len(spans))
        per_word = counts[which]
        at = np.repeat(np.cumsum(counts)[which] - counts[which] - (np.cumsum(per_word) - per_word), per_word)
        at += np.arange(len(at))
        word, left, bound = (np.repeat(x, per_word) for x in (word, left, bound))
        letter, a, b = letter[at], a[at], b[at]
        next_letter = np.where(left > 0, self.text[self.starts[word] + left - 1], 0)
        last_letter = self.text[self.starts[word] + left]  # the delimiter behind a whole word
        replaced = (left > 0) & (letter > next_letter)
        inserted = (letter != next_letter) if mirrored else (left < bound) & (letter != last_letter)
        return [(word[replaced], left[replaced] - 1, a[replaced], b[replaced]),
                (word[inserted], left[inserted], a[inserted], b[inserted])]
