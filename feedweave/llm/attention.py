"""A small causal self-attention model over subword ids, in NumPy.

The model predicts the class of the next id.  Frequent ids are classes of their
own; the others share some, and how likely an id is within its class comes from
counts.  The input works the same way with more symbols.  The last symbol alone
gives a first guess, which starts from pair counts; one attention layer with
learned distance weights adds what the context before it tells.
"""

from __future__ import annotations

import math

import numpy as np

CLASSES, SHARED, SYMBOLS, WIDTH, CONTEXT = 192, 32, 1024, 16, 32
START, PAD = SYMBOLS, SYMBOLS + 1
#: Pairs that the overall frequencies count for beside a symbol's own.
PRIOR = 200
#: Steps of fitting the weights at least; long sequences take more.
STEPS = 1500
#: Places whose classes are weighed together; so many stay in a processor's cache.
ROWS = 256
#: Powers of two take half the time of powers of e.
LOG2E = float(np.log2(np.e))
#: Where each symbol's vector lies among the numbers of all vectors.
CELLS = np.arange((SYMBOLS + 2) * WIDTH).reshape(-1, WIDTH)


def assign(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class and the input symbol of each id, by the ids' counts."""
    order = np.argsort(-counts, kind="stable")
    out = []
    for size in (CLASSES, SYMBOLS):
        own = size - SHARED
        mass = np.cumsum(counts[order[own:]] + 0.1)
        groups = np.empty(len(counts), np.int64)
        groups[order[:own]] = np.arange(min(own, len(order)))
        groups[order[own:]] = own + np.minimum(mass / mass[-1] * SHARED, SHARED - 1).astype(np.int64)
        out.append(groups)
    return out[0], out[1]


def context_mask(queries: int) -> tuple[np.ndarray, np.ndarray]:
    """For the last ``queries`` places of a window: distance to each place in
    it, and whether that place is later and so hidden."""
    distance = np.arange(CONTEXT - queries, CONTEXT)[:, None] - np.arange(CONTEXT)
    return np.maximum(distance, 0), distance < 0


DISTANCE, HIDDEN = context_mask(CONTEXT)


class Attention:
    """The model's weights by name, and how to train and to apply them."""

    def __init__(self, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        shapes = {"vectors": (SYMBOLS + 2, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
                  "near": (SYMBOLS + 2, CLASSES), "far": (WIDTH, CLASSES), "distance": (CONTEXT,)}
        self.weights = {name: (random.normal(0, 0.3, shape) if len(shape) > 1 else np.zeros(shape)).astype(np.float32)
                        for name, shape in shapes.items()}
        self.weights["near"] = np.exp(self.weights["near"])

    def gradients(self, symbols: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss in nats and gradients for windows of symbols and the
        classes that follow each of them."""
        w, n, kind = self.weights, targets.size, self.weights["far"].dtype
        given, follow = symbols.ravel(), targets.ravel()
        x = w["vectors"].take(given, axis=0)
        inner = np.hstack([w["query"], w["key"], w["value"]])
        q, k, v = ((x @ w[name]).reshape(*symbols.shape, WIDTH) for name in ("query", "key", "value"))
        seen = (q * kind.type(LOG2E)) @ np.ascontiguousarray(k.transpose(0, 2, 1))
        np.exp2(np.minimum(seen, 60, out=seen), out=seen)
        seen *= np.where(HIDDEN, 0, np.exp(w["distance"])[DISTANCE]).astype(kind)
        mass = (seen @ np.ones(CONTEXT, kind)).reshape(n, 1)
        read = (seen @ v).reshape(n, WIDTH) / mass
        loss, d_read, d_far = self.class_gradients(read, given, follow)
        # Attention is left as it is, not divided by its sum; what comes back to it is.
        d_read /= mass
        inward = np.einsum("ij,ij->i", d_read, read).reshape(*symbols.shape, 1)
        d_read = d_read.reshape(v.shape)
        d_scores = d_read @ np.ascontiguousarray(v.transpose(0, 2, 1))
        d_scores -= inward
        d_scores *= seen
        d_inner = np.empty((*symbols.shape, 3 * WIDTH), kind)
        np.matmul(d_scores, k, out=d_inner[..., :WIDTH])
        np.matmul(d_scores.transpose(0, 2, 1), q, out=d_inner[..., WIDTH:2 * WIDTH])
        np.matmul(seen.transpose(0, 2, 1), d_read, out=d_inner[..., 2 * WIDTH:])
        vectors = np.zeros(CELLS.size, kind)
        np.add.at(vectors, CELLS.take(given, axis=0).ravel(), (d_inner.reshape(n, -1) @ inner.T).ravel())
        d_query, d_key, d_value = np.split((x.reshape(v.shape).transpose(0, 2, 1) @ d_inner).sum(axis=0), 3, axis=1)
        by_distance = d_scores.sum(axis=0)
        return loss, {
            "vectors": vectors.reshape(-1, WIDTH), "query": d_query, "key": d_key, "value": d_value, "far": d_far,
            "distance": np.bincount(DISTANCE[~HIDDEN], by_distance[~HIDDEN], CONTEXT).astype(kind)}

    def class_gradients(self, read: np.ndarray, given: np.ndarray, follow: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Mean loss, and gradients of what was read at each place and of its weights."""
        near, far, n = self.weights["near"], self.weights["far"], len(read)
        powers, back = far * far.dtype.type(LOG2E), np.ascontiguousarray(far.T)
        large = max(read.max(), -read.min()) * np.abs(powers).sum(axis=0).max() > 100
        d_read, d_far, chosen, total = np.empty_like(read), np.zeros_like(far), np.empty(n, far.dtype), np.empty(n, far.dtype)
        room, one = np.empty((2, min(n, ROWS), CLASSES), far.dtype), np.ones(CLASSES, far.dtype)
        own = np.arange(n) % ROWS * CLASSES + follow
        for start in range(0, n, ROWS):
            part = slice(start, start + ROWS)
            d, guess = room[:, :len(read[part])]
            np.matmul(read[part], powers, out=d)
            if large:
                d -= d.max(axis=1, keepdims=True)
            np.exp2(d, out=d)
            d *= near.take(given[part], axis=0, out=guess, mode="clip")
            np.matmul(d, one, out=total[part])
            flat = d.reshape(-1)
            chosen[part] = flat[own[part]]
            flat[own[part]] = chosen[part] - total[part]
            np.matmul(d, back, out=d_read[part])
            d_far += (read[part] / (total[part, None] * n)).T @ d
        d_read /= total[:, None] * n
        return -float(np.log(chosen / total + 1e-20).mean()), d_read, d_far

    def guess(self, pairs: np.ndarray) -> None:
        """Set the first guesses from how often each class follows each symbol."""
        overall = (pairs.sum(axis=0) + 1) / (pairs.sum() + CLASSES)
        self.weights["near"] = ((pairs + PRIOR * overall) / (pairs.sum(axis=1, keepdims=True) + PRIOR)).astype(np.float32)

    def fitted(self) -> np.ndarray:
        """All weights but the first guesses, one after another."""
        return np.concatenate([w.ravel() for name, w in self.weights.items() if name != "near"])

    def take(self, fitted: np.ndarray) -> None:
        """Set the weights that ``fitted`` returned."""
        at = 0
        for name, w in self.weights.items():
            if name != "near":
                self.weights[name] = fitted[at:at + w.size].reshape(w.shape).astype(np.float32)
                at += w.size

    def train(self, symbols: np.ndarray, classes: np.ndarray, part: int = 0, parts: int = 1, batch: int = 48,
              rate: float = 0.01, seed: int = 11) -> None:
        """Fit all weights but the first guesses by Adam; ``classes[i]`` follows ``symbols[i]``.

        The steps are dealt into ``parts``, of which this takes one.  All parts
        together take every window of the sequence once, or more often if it is short.
        """
        if not len(symbols):
            return
        if len(symbols) < CONTEXT:
            symbols, classes = np.resize(symbols, CONTEXT), np.resize(classes, CONTEXT)
        starts = np.minimum(np.arange(0, len(symbols), CONTEXT), len(symbols) - CONTEXT)
        starts = np.random.default_rng(seed).permutation(starts)
        steps = max(STEPS, -(-len(starts) // batch))
        begin, end = steps * part // parts, steps * (part + 1) // parts
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items() if k != "near"}
        for step in range(1, end - begin + 1):
            at = starts.take(np.arange(batch) + (begin + step - 1) * batch, mode="wrap")[:, None] + np.arange(CONTEXT)
            _, gradients = self.gradients(symbols[at], classes[at])
            pace = rate * (1 - 0.9 * (begin + step) / steps) * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for name, g in gradients.items():
                mean, square = moments[name]
                mean *= 0.9
                mean += 0.1 * g
                square *= 0.99
                square += 0.01 * (g * g)
                change = np.sqrt(square)
                change += 1e-8
                self.weights[name] -= np.divide(pace * mean, change, out=change)

    def score(self, symbols: np.ndarray, classes: np.ndarray, share: np.ndarray,
              at_once: int = 128) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each class given the symbols up to the
        same place, and the mean of ``share`` over all classes there.  Texts
        start at multiples of half the context, each after so many ``PAD``.

        Windows overlap by half; each scores only its second half, so every
        place is scored once with at least half a window of context.
        """
        half, w = CONTEXT // 2, self.weights
        size = -(-len(symbols) // half) * half
        padded = np.full(size + half, PAD)
        padded[half:half + len(symbols)] = symbols
        distance, hidden = context_mask(half)
        decay = np.where(hidden, 0, np.exp(w["distance"])[distance]).astype(np.float32)
        q, k, v = (w["vectors"] @ w[name] for name in ("query", "key", "value"))
        q, k = (q * LOG2E).astype(np.float32), k.astype(np.float32)
        # One more column adds up the attention.  Padding adds nothing to it.
        value = np.hstack([v, np.ones((SYMBOLS + 2, 1))]).astype(np.float32)
        value[PAD] = 0
        near, powers = w["near"].astype(np.float32), (w["far"] * LOG2E).astype(np.float32)
        # What is read is a mean of values, which bounds the powers.
        excess = max(0, (v @ powers).max() - 60)
        sums = np.stack([np.ones(CLASSES), share], axis=1).astype(np.float32)
        out, means = np.empty(size, np.float32), np.empty(size, np.float32)
        follow = np.zeros(size, np.int64)
        follow[:len(classes)] = classes
        room, rows = np.empty((2, ROWS, CLASSES), np.float32), np.arange(ROWS) * CLASSES
        for start in range(0, size // half, at_once):
            count = min(at_once, size // half - start)
            keys = padded[(start + np.arange(count))[:, None] * half + np.arange(CONTEXT)]
            scores = q.take(keys[:, half:], axis=0) @ np.ascontiguousarray(k.take(keys, axis=0).transpose(0, 2, 1))
            np.exp2(np.minimum(scores, 60, out=scores), out=scores)
            scores *= decay
            read = (scores @ value.take(keys, axis=0)).reshape(-1, WIDTH + 1)
            read = read[:, :WIDTH] / (read[:, WIDTH:] + np.float32(1e-30))
            given = keys[:, half:].ravel()
            for first in range(0, len(read), ROWS):
                part = slice(first, min(first + ROWS, len(read)))
                wanted = slice(start * half + part.start, start * half + part.stop)
                chances, guess = room[:, :part.stop - first]
                np.matmul(read[part], powers, out=chances)
                if excess:
                    chances -= excess
                near.take(given[part], axis=0, out=guess, mode="clip")
                own = rows[:len(chances)] + follow[wanted]
                picked = chances.ravel()[own] / LOG2E + np.log(guess.ravel()[own])
                np.exp2(chances, out=chances)
                chances *= guess
                total, shared = (chances @ sums).T + np.float32(1e-30)
                out[wanted] = picked - np.log(total)
                means[wanted] = shared / total
        return out[:len(symbols)], means[:len(symbols)]
