"""A gated recurrent network over word ids with a class-factored softmax, in NumPy.

The next word's probability is that of its class times that of the word in its class.
Classes of frequent words are softmaxes over their words; the others are leaves whose
words the caller weighs. Training is truncated backpropagation; the state carries over
from window to window, in training as in scoring.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

HIDDEN = 32
CLASS_WORDS = 64        # words in a class of frequent words
LANES = 64              # streams trained side by side
MOST_LANES = 512        # the same for a long stream
UPDATES = 256           # fewest changes of the weights in one pass over a long stream
STEPS = 16              # words between truncations
RATE = 0.01
BLOCK = 512             # rows whose scores are computed at a time
PART = 16_384           # weights that are changed at a time


class Network(NamedTuple):
    """Ids below ``words.shape[0] * CLASS_WORDS`` are frequent words; each further id is a class."""

    inputs: np.ndarray      # id -> what it adds to the gates
    state: np.ndarray
    classes: np.ndarray     # last row: bias
    words: np.ndarray       # class -> weights of its words; last row: bias

    @classmethod
    def new(cls, n_classes: int, n_leaves: int, seed: int = 1) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        return cls(draw(n_classes * CLASS_WORDS + n_leaves, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN),
                   draw(HIDDEN + 1, n_classes + n_leaves), draw(n_classes, HIDDEN + 1, CLASS_WORDS))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self])

    def filled(self, flat: np.ndarray) -> Network:
        ends = np.cumsum([x.size for x in self])[:-1]
        return Network(*[part.reshape(x.shape) for part, x in zip(np.split(flat, ends), self)])

    def class_of(self, ids: np.ndarray) -> np.ndarray:
        n = len(self.words)
        return np.where(ids < n * CLASS_WORDS, ids // CLASS_WORDS, ids - n * CLASS_WORDS + n)

    def gates(self) -> tuple[np.ndarray, np.ndarray]:
        """``inputs`` and ``state`` with each gate's weights apart, so that work on one gate reads no other's."""
        return tuple(np.ascontiguousarray(x.reshape(len(x), 3, HIDDEN).transpose(1, 0, 2)) for x in (self.inputs, self.state))

    def log_probabilities(self, h: np.ndarray, ids: np.ndarray, gradients: Network | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each id after state ``h``; with ``gradients``, adds the
        loss's gradients there and also gives the one of ``h``."""
        target = self.class_of(ids).astype(np.int16)
        order = np.argsort(target, kind="stable")
        target, ids = target[order], ids[order]
        h = np.concatenate([h.take(order, axis=0), np.ones((len(h), 1), h.dtype)], axis=1)      # the last column meets the bias
        found, slope = np.empty(len(ids), h.dtype), None if gradients is None else np.empty((len(h), HIDDEN), h.dtype)
        for at in range(0, len(ids), BLOCK):
            part = slice(at, at + BLOCK)
            found[part], back = _softmax(h[part], target[part], self.classes, None if gradients is None else gradients.classes)
            if gradients is not None:
                slope[part] = back
        ends = np.searchsorted(target, np.arange(len(self.words) + 1, dtype=np.int16))
        for c in np.flatnonzero(np.diff(ends)):
            part = slice(ends[c], ends[c + 1])
            chosen, back = _softmax(h[part], ids[part] - c * CLASS_WORDS, self.words[c], None if gradients is None else gradients.words[c])
            found[part] += chosen
            if gradients is not None:
                slope[part] += back
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return found[place], None if gradients is None else slope.take(place, axis=0)

    def window_gradients(self, before: np.ndarray, after: np.ndarray, h: np.ndarray, end_id: int) -> tuple[Network, np.ndarray, float]:
        """Gradients of the mean loss of one window (steps by lanes), the last state and the loss."""
        gradients = Network(*[np.zeros_like(x) for x in self])
        inputs, state = self.gates()
        goes_on = (before != end_id).astype(h.dtype)[:, :, None]       # a new text starts afresh
        past, trace = [], []
        for ids, same in zip(before, goes_on):
            h = h * same
            past.append(h)
            h, *gates = step(inputs.take(ids, axis=1), state, h)
            trace.append((h, *gates))
        found, slope = self.log_probabilities(np.concatenate([t[0] for t in trace]), after.ravel(), gradients)
        slope, back = slope.reshape(*before.shape, HIDDEN), np.zeros_like(h)
        d_x, d_a = (np.empty((3, *before.shape, HIDDEN), h.dtype) for _ in range(2))
        for t in range(len(before) - 1, -1, -1):
            _, keep, reset, new, a = trace[t]
            back += slope[t]
            change = 1 - keep
            d_new = back * change
            d_x[0, t] = d_new * keep * (past[t] - new)
            d_new *= 1 - new * new
            d_x[2, t] = d_new
            d_new *= reset
            d_a[2, t] = d_new
            d_x[1, t] = d_new * a * (1 - reset)
            d_a[:2, t] = d_x[:2, t]
            back *= keep
            for d, weights in zip(d_a[:, t], state):
                back += d @ weights.T
            back *= goes_on[t]
        past = np.concatenate(past).T
        place = (before.reshape(-1, 1) * (3 * HIDDEN) + np.arange(HIDDEN)).ravel()
        for gate in range(3):
            gradients.state[:, gate * HIDDEN:(gate + 1) * HIDDEN] = past @ d_a[gate].reshape(-1, HIDDEN)
            np.add.at(gradients.inputs.reshape(-1)[gate * HIDDEN:], place, d_x[gate].reshape(-1))     # far faster on one axis
        for g in gradients:
            g /= before.size
        return gradients, h, -float(found.mean())


def step(x: np.ndarray, state: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after words that add ``x`` to the gates, and what its gradient needs."""
    a = np.matmul(h, state)
    gates = x[:2] + a[:2]
    gates *= 0.5                                # the logistic function, by way of tanh
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    keep, reset = gates
    new = reset * a[2]
    new += x[2]
    np.tanh(new, out=new)
    after = h - new
    after *= keep
    after += new
    return after, keep, reset, new, a[2]


def _softmax(h: np.ndarray, chosen: np.ndarray, weights: np.ndarray, gradients: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each row's chosen outcome; adds to ``gradients`` and gives that of ``h``."""
    rows = np.arange(len(h))
    scores = h @ weights
    if scores.max() > 60 or scores.min() < -60:     # the exponentials could leave the range of floats
        scores -= scores.max(axis=1, keepdims=True)
    out = scores[rows, chosen]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    out -= np.log(total)
    if gradients is None:
        return out, None
    scores[rows, chosen] -= total
    share = (1 / total)[:, None]                    # scales the narrow side of both products
    gradients += (h * share).T @ scores
    return out, (scores @ weights[:-1].T) * share


def train(network: Network, stream: np.ndarray, end_id: int, n_words: int) -> Network:
    """Learn every word of a stream of texts, each closed by ``end_id``.

    A stream of fewer than ``n_words`` is gone through until so many are learned from.
    """
    n = len(stream) - 1
    if n < 1:
        return network
    lanes = min(max(LANES, min(MOST_LANES, n // (STEPS * UPDATES))), max(1, n // STEPS))
    length = -(-n // lanes)                         # the last lane is filled up from the start
    before, after = (np.resize(ids, lanes * length).reshape(lanes, length).T.copy() for ids in (stream[:-1], stream[1:]))
    n_words = max(n_words, before.size)
    weights = network.flat()
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    turn, learned = 0, 0
    while learned < n_words:
        h = np.zeros((lanes, HIDDEN), np.float32)
        for at in range(0, length, STEPS):
            window = before[at:at + STEPS]
            gradients, h, _ = network.filled(weights).window_gradients(window, after[at:at + STEPS], h, end_id)
            slope, turn = gradients.flat(), turn + 1
            rate = RATE * max(0.1, 1 - learned / n_words) / (1 - 0.9 ** turn)
            for low in range(0, len(weights), PART):      # in parts that stay in the processor's cache
                part = slice(low, low + PART)
                g, m, s = slope[part], mean[part], spread[part]
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                weights[part] -= rate * m / (np.sqrt(s / (1 - 0.99 ** turn)) + 1e-6)
            learned += window.size
            if learned >= n_words:
                break
    return network.filled(weights)


def score(network: Network, ids: np.ndarray, first: np.ndarray, end_id: int, group: int = 4096, rows: int = 16_384) -> np.ndarray:
    """Natural log probability of each whole text; text ``i`` is ``ids[first[i]:first[i + 1]]``."""
    length, (inputs, state) = np.diff(first), network.gates()
    out, order = np.zeros(len(length)), np.argsort(-length, kind="stable")
    for at in range(0, len(order), group):
        texts = order[at:at + group]
        n, start = length[texts], first[:-1][texts]
        longest = int(n[0])
        going = np.searchsorted(-n, -np.arange(longest))        # texts that have a word at each step
        h, before = np.zeros((len(texts), HIDDEN), np.float32), np.full(len(texts), end_id)
        states, targets, held = [], [], 0
        for t in range(longest):
            h = step(inputs.take(before[:going[t]], axis=1), state, h[:going[t]])[0]
            before = ids[start[:going[t]] + t]
            states.append(h)
            targets.append(before)
            held += len(h)
            if held >= rows or t == longest - 1:
                found, _ = network.log_probabilities(np.concatenate(states), np.concatenate(targets))
                owners = np.concatenate([np.arange(len(s)) for s in states])
                out[texts] += np.bincount(owners, found, minlength=len(texts))
                states, targets, held = [], [], 0
    return out
