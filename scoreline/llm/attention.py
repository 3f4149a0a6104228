"""A small causal self-attention model of subword ids, in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

WINDOW, STRIDE = 32, 16
_WIDTH, _CLASSES, CONTEXTS = 16, 64, 128
_LOG2_E = np.float32(np.log2(np.e))
#: Windows scored and learned from at once, so few that their numbers stay in the processor's cache.
_AT_ONCE, _TAUGHT_AT_ONCE = 192, 128


def context_columns(n: np.ndarray) -> np.ndarray:
    """The column of each id among the most frequent ones, -1 for all others."""
    column = np.full(len(n), -1)
    frequent = np.argsort(-n, kind="stable")[:CONTEXTS]
    column[frequent] = np.arange(len(frequent))
    return column


def _classes(n: np.ndarray, near: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """A class for each id, by the frequent ids beside it, and a first vector for each."""
    vocabulary, used = len(n), np.flatnonzero(n)
    rows = np.sqrt(near[used])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True) + 1e-6
    _, _, axes = np.linalg.svd(rows.T @ rows)
    points = rows @ axes[:_WIDTH].T
    centres = points[rng.choice(len(points), _CLASSES, replace=len(points) < _CLASSES, p=n[used] / n.sum())]
    for _ in range(15):
        nearest = ((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)).argmin(1)
        weight = np.bincount(nearest, n[used], minlength=_CLASSES)
        for k in range(_WIDTH):
            total = np.bincount(nearest, n[used] * points[:, k], minlength=_CLASSES)
            centres[:, k] = np.where(weight > 0, total / np.maximum(weight, 1), centres[:, k])
    classes, vectors = np.zeros(vocabulary, dtype=np.int64), np.zeros((vocabulary, _WIDTH), dtype=np.float32)
    classes[used], vectors[used] = nearest, points
    return classes, vectors


class AttentionModel:
    """Predicts the class of the next id by attention over the ids before it, and the id by its share of the class."""

    def __init__(self, n: np.ndarray, near: np.ndarray, opens: np.ndarray, seed: int = 7):
        """An untrained model.

        `n` counts each id of the vocabulary, `near` how often each of the
        `context_columns` stands before it and, in as many columns more, after
        it; `opens` tells for each id whether words begin with it.
        """
        rng = np.random.default_rng(seed)
        self.classes, vectors = _classes(n, near, rng)
        n = n + 0.05
        self.share = np.log(n / np.bincount(self.classes, n, minlength=_CLASSES)[self.classes]).astype(np.float32)
        opening = np.bincount(self.classes, n * opens, minlength=_CLASSES)
        #: Share of each class that opens a word, and of each class among the ids that do.
        self.opening = (opening / np.maximum(np.bincount(self.classes, n, minlength=_CLASSES), 0.05)).astype(np.float32) + np.float32(1e-6)
        self.usual = np.log((opening + 1) / (opening + 1).sum()).astype(np.float32)
        small = lambda *shape: rng.normal(0, 0.3 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.p = {
            "ids": vectors, "places": small(WINDOW, _WIDTH), "query": small(_WIDTH, _WIDTH), "key": small(_WIDTH, _WIDTH),
            "value": small(_WIDTH, _WIDTH), "up": small(_WIDTH, 2 * _WIDTH) + 0, "out": small(2 * _WIDTH, _CLASSES),
            "bias": np.log(np.bincount(self.classes, n, minlength=_CLASSES) + 1.0).astype(np.float32),
        }

    def train(self, batches: Iterable[np.ndarray], rate: Callable[[int], float]) -> None:
        """One step for each batch of windows (rows of WINDOW + 1 ids), at the rate for its number from 1."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for step, batch in enumerate(batches, 1):
            used, gradient = self._gradient(batch[:, :-1], self.classes[batch[:, 1:]])
            for k, g in gradient.items():
                # of the id vectors, only those of the batch move
                at = used if k == "ids" else slice(None)
                a, b = moments[k][0][at], moments[k][1][at]
                a = moments[k][0][at] = a + np.float32(0.1) * (g - a)
                b = moments[k][1][at] = b + np.float32(0.01) * (g * g - b)
                self.p[k][at] -= np.float32(rate(step) / (1 - 0.9**step)) * a / (np.sqrt(b / np.float32(1 - 0.99**step)) + np.float32(1e-7))

    def _forward(self, ids: np.ndarray, queries: slice, hidden: int = 0) -> tuple[np.ndarray, ...]:
        """What the places in `queries` attend to and predict; none attends to the first `hidden` places.

        The last array holds the odds of each class, to be multiplied by those
        of `_usual_odds`.  Keys and values are not worked out for every place:
        their matrices are applied to the queries and to what they attend to.
        Powers of 2 take half the time of powers of e.
        """
        p = self.p
        x = p["ids"].take(ids, axis=0)
        x += p["places"]
        across = np.ascontiguousarray(x.transpose(0, 2, 1))
        weights = x[:, queries] @ (self._affinity() * _LOG2_E) @ across
        np.exp2(np.minimum(weights, 60 * _LOG2_E, out=weights), out=weights)
        places = np.arange(WINDOW)
        weights *= ((places[queries, None] >= places) & (places >= hidden)).astype(np.float32)
        total = (weights @ np.ones(WINDOW, dtype=np.float32))[..., None] + np.float32(1e-30)
        heard = weights @ x
        heard /= total
        mixed = heard @ p["value"]
        mixed += x[:, queries]
        state = mixed @ p["up"]
        np.tanh(state, out=state)
        odds = state @ (p["out"] * _LOG2_E)
        if np.abs(p["out"]).sum(0).max() > 80:
            np.clip(odds, -80 * _LOG2_E, 80 * _LOG2_E, out=odds)
        np.exp2(odds, out=odds)
        return x, across, weights, total, heard, mixed, state, odds

    def _affinity(self) -> np.ndarray:
        """How strongly one vector attends to another, as a matrix between them."""
        return self.p["query"] @ self.p["key"].T * np.float32(1 / np.sqrt(_WIDTH))

    def _usual_odds(self) -> np.ndarray:
        """The odds of each class whatever the ids before, 1 for the largest."""
        return np.exp(np.maximum(self.p["bias"] - self.p["bias"].max(), -60))

    def _gradient(self, ids: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The distinct ids, and the gradient of every parameter, with a row for each of those ids."""
        parts = [self._part_of_gradient(ids[at : at + _TAUGHT_AT_ONCE], target[at : at + _TAUGHT_AT_ONCE], np.float32(1 / target.size))
                 for at in range(0, len(ids), _TAUGHT_AT_ONCE)]
        g = {k: sum(part[k] for _, part in parts) for k in parts[0][1]}
        # short integers are sorted by their digits
        ids = ids.ravel().astype(np.uint16 if len(self.classes) <= 1 << 16 else np.int64)
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        g["ids"] = np.add.reduceat(np.concatenate([d for d, _ in parts]).reshape(-1, _WIDTH).take(order, axis=0), first)
        return ids[first], g

    def _part_of_gradient(self, ids: np.ndarray, target: np.ndarray, weight: np.float32) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The gradient of the vector at every place, and of all parameters but those vectors; each place has this weight."""
        p, usual, affinity = self.p, self._usual_odds(), self._affinity()
        x, across, weights, total, heard, mixed, state, d = self._forward(ids, slice(0, WINDOW))
        flat = lambda a: a.reshape(-1, a.shape[-1])
        # one small product for each window is faster than a single one of the whole batch
        product = lambda a, b: (a.transpose(0, 2, 1) @ b).sum(0)
        back = lambda name: np.ascontiguousarray(p[name].T)
        # d times the usual odds is the gradient of the logits
        d *= weight / (d @ usual)[..., None]
        d.reshape(-1)[np.arange(0, d.size, _CLASSES) + target.ravel()] -= (weight / usual).take(target.ravel())
        g = {"out": product(state, d) * usual, "bias": np.ones(target.size, dtype=np.float32) @ flat(d) * usual}
        d = d @ (back("out") * usual[:, None])
        state *= state
        d *= np.subtract(np.float32(1), state, out=state)
        g["up"] = product(mixed, d)
        d = d @ back("up")
        g["value"] = product(heard, d)
        dh = d @ back("value")
        dh /= total
        dw = dh @ across
        dw -= np.einsum("bij,bij->bi", dh, heard)[..., None]
        dw *= weights
        asked = dw @ x
        both = product(x, asked) * np.float32(1 / np.sqrt(_WIDTH))
        g |= {"query": both @ p["key"], "key": both.T @ p["query"]}
        d += asked @ np.ascontiguousarray(affinity.T)
        d += dw.transpose(0, 2, 1) @ (x @ affinity)
        d += weights.transpose(0, 2, 1) @ dh
        g["places"] = d.sum(0)
        return d, g

    def log_probabilities(self, ids: np.ndarray, counts: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log probability of every id of texts laid end to end, each given those before it in its text.

        Also returns the logs of how much likelier than usual the text so far
        makes a word that begins with an id of this class, and of the chance
        that a word begins here.

        Windows overlap by half: each id is predicted once, from the second
        half of a window (`start` stands before a text), so with at least
        WINDOW - STRIDE ids of context where the text has them.
        """
        ends = np.cumsum(counts)
        first = ends - counts
        inputs = np.zeros(len(ids) + WINDOW, dtype=np.int64)
        inputs[WINDOW - STRIDE + 1 : WINDOW - STRIDE + len(ids)] = ids[:-1]
        inputs[WINDOW - STRIDE + first[counts > 0]] = start
        classes = self.classes[ids]
        blocks = -(-counts // STRIDE)
        text = np.repeat(np.arange(len(counts)), blocks)
        begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * STRIDE
        windows = np.lib.stride_tricks.sliding_window_view(inputs, WINDOW)
        targets = np.lib.stride_tricks.sliding_window_view(np.append(classes, np.zeros(STRIDE, dtype=np.int64)), STRIDE)
        usual = self._usual_odds()
        sums = usual[:, None] * np.stack([np.ones(_CLASSES, dtype=np.float32), self.opening], axis=1)
        # for each place the odds of its class, of all classes, and of a word that opens there
        odds = np.empty((len(text), STRIDE, 3), dtype=np.float32)
        opens_text = begin == first[text]
        # no place of the text stands before its first window
        for group, hidden in ((np.flatnonzero(opens_text), WINDOW - STRIDE), (np.flatnonzero(~opens_text), 0)):
            for at in range(0, len(group), _AT_ONCE):
                now = group[at : at + _AT_ONCE]
                found = self._forward(windows[begin[now]], slice(WINDOW - STRIDE, WINDOW), hidden)[-1]
                its_class = targets[begin[now]] + np.arange(0, found.size, _CLASSES).reshape(-1, STRIDE)
                odds[now, :, 0], odds[now, :, 1:] = found.reshape(-1).take(its_class), found @ sums
        chosen, total, opening = np.log(odds[np.arange(STRIDE) < (ends[text] - begin)[:, None]]).T
        return (
            chosen - total + (self.share + np.log(usual)[self.classes])[ids],
            chosen - opening + (np.log(usual * self.opening) - self.usual)[classes],
            opening - total,
        )
