"""A gated recurrent network that predicts the next word, in NumPy.

The output is factored: a softmax over classes of words of similar frequency,
times a softmax over the words of the class. Texts lie one after another in
lanes that advance together, window by window; the state runs on from one
window to the next and starts afresh with each text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np

#: Word that closes each text; it also stands before the first word.
END = 0
#: Word that stands for all words without a place of their own.
RARE = 1

#: Length of the state.
HIDDEN = 16
#: Words between two steps of the training, and how far back a gradient reaches.
WINDOW = 16
#: Texts read side by side.
LANES = 256
#: Windows that a training pass should have at least; few texts take fewer lanes for it.
WINDOWS = 200
RATE = 0.06


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(logits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities, in place of the logits, and the logs of those of the targets.

    States lie between -1 and 1, so the largest logits of all rows are close
    enough to share one shift.
    """
    logits -= logits.max()
    found = logits[np.arange(len(logits)), targets]
    np.exp(logits, out=logits)
    total = np.maximum(logits @ np.ones(logits.shape[1], logits.dtype), np.float32(1e-37))
    logits /= total[:, None]
    return logits, found - np.log(total)


def lanes(texts: Sequence[np.ndarray], n_lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of the words and the text numbers of the lanes, each an array of steps by lanes.

    ``texts`` are arrays of words that end with ``END``. The longest come
    first, each to the shortest lane. Lanes that are used up drop out from the
    right; within a window they are filled with the text number -1.
    """
    heap = [(0, lane) for lane in range(min(n_lanes, len(texts)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for number in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = heap[0]
        dealt[lane].append(number)
        heapq.heapreplace(heap, (length + len(texts[number]), lane))
    order = sorted(heap, key=lambda entry: -entry[0])
    if not order:
        return
    steps = -(-order[0][0] // WINDOW) * WINDOW
    words = np.full((len(order), steps), END, np.uint16)
    numbers = np.full((len(order), steps), -1, np.int32)
    for row, (length, lane) in enumerate(order):
        words[row, :length] = np.concatenate([texts[i] for i in dealt[lane]])
        numbers[row, :length] = np.repeat(dealt[lane], [len(texts[i]) for i in dealt[lane]])
    lengths = np.array([length for length, _ in order])
    for start in range(0, steps, WINDOW):
        active = int((lengths > start).sum())
        yield words[:active, start : start + WINDOW].T, numbers[:active, start : start + WINDOW].T


class GatedNetwork:
    """Weights of the network, and the sums of squared gradients that set the step size of each."""

    def __init__(self, weights: dict[str, np.ndarray], squares: dict[str, np.ndarray]):
        self.weights, self.squares = weights, squares

    @classmethod
    def from_counts(cls, counts: np.ndarray, hidden: int = HIDDEN, seed: int = 7) -> GatedNetwork:
        """An untrained network that gives each word the probability that its count suggests."""
        width = max(1, int(np.ceil(np.sqrt(len(counts)))))
        classes = -(-len(counts) // width)
        padded = np.zeros(classes * width)
        padded[: len(counts)] = counts + 1.0
        by_class = padded.reshape(classes, width)
        with np.errstate(divide="ignore"):
            word_bias = np.maximum(np.log(by_class / by_class.sum(axis=1, keepdims=True)), -40)
        rng = np.random.default_rng(seed)
        weights = {
            "input": rng.normal(0, 0.3, (classes * width, 3 * hidden)),
            "state": rng.normal(0, 0.5 / np.sqrt(hidden), (hidden, 3 * hidden)),
            "class": np.zeros((hidden, classes)),
            "class_bias": np.log(by_class.sum(axis=1) / padded.sum()),
            "word": np.zeros((classes, hidden, width)),
            "word_bias": word_bias,
        }
        weights = {name: value.astype(np.float32) for name, value in weights.items()}
        return cls(weights, {name: np.full_like(value, 1e-2) for name, value in weights.items()})

    def to_vector(self) -> np.ndarray:
        """All weights and squares in one array."""
        return np.concatenate([a.ravel() for part in (self.weights, self.squares) for a in part.values()])

    def with_vector(self, vector: np.ndarray) -> GatedNetwork:
        """A network of the same shape with the weights and squares of ``vector``."""
        parts, start = [], 0
        for part in (self.weights, self.squares):
            taken = {}
            for name, old in part.items():
                taken[name] = vector[start : start + old.size].reshape(old.shape).astype(np.float32)
                start += old.size
            parts.append(taken)
        return GatedNetwork(*parts)

    def _states(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, list]:
        w, hidden = self.weights, state.shape[1]
        given = w["input"][inputs]
        kept, states = [], np.empty((len(inputs) + 1, *state.shape), np.float32)
        states[0] = state
        for t, words in enumerate(inputs):
            before = states[t] * (words != END)[:, None]
            moved = before @ w["state"]
            gates = _sigmoid(given[t, :, : 2 * hidden] + moved[:, : 2 * hidden])
            keep, reset = gates[:, :hidden], gates[:, hidden:]
            new = np.tanh(given[t, :, 2 * hidden :] + reset * moved[:, 2 * hidden :])
            states[t + 1] = new + keep * (before - new)
            kept.append((before, keep, reset, new, moved[:, 2 * hidden :]))
        return states, kept

    def _output(self, states: np.ndarray, targets: np.ndarray) -> tuple:
        """Log-probabilities of the targets, sorted by class, with what the gradient needs."""
        w = self.weights
        width = w["word_bias"].shape[1]
        order = np.argsort(targets, kind="stable")
        states, classes, places = states[order], targets[order] // width, targets[order] % width
        bounds = np.searchsorted(classes, np.arange(len(w["word_bias"]) + 1))
        runs = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
        by_class, found = _softmax(states @ w["class"] + w["class_bias"], classes)
        by_word = w["word_bias"][classes]
        for c, run in runs:
            by_word[run] += states[run] @ w["word"][c]
        by_word, found_word = _softmax(by_word, places)
        return order, states, classes, places, runs, by_class, by_word, found + found_word

    def log_probabilities(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural log of the probability of each text; the texts are arrays of words that end with ``END``."""
        total = np.zeros(len(texts) + 1)
        state = last = None
        for words, numbers in lanes(texts, LANES):
            n = words.shape[1]
            state = np.zeros((n, len(self.weights["state"])), np.float32) if state is None else state[:n]
            last = np.full(n, END, words.dtype) if last is None else last[:n]
            states, _ = self._states(np.vstack([last, words[:-1]]), state)
            order, *_, found = self._output(states[1:].reshape(-1, state.shape[1]), words.ravel())
            total += np.bincount(numbers.ravel()[order] + 1, found, len(total))
            state, last = states[-1], words[-1]
        return total[1:]

    def train(self, texts: Sequence[np.ndarray]) -> None:
        """One pass over the texts, with a step after each window; gradients end at the window's start."""
        n_lanes = int(np.clip(sum(map(len, texts)) // (WINDOW * WINDOWS), 8, LANES))
        state = last = None
        for words, numbers in lanes(texts, n_lanes):
            n = words.shape[1]
            state = np.zeros((n, len(self.weights["state"])), np.float32) if state is None else state[:n]
            last = np.full(n, END, words.dtype) if last is None else last[:n]
            inputs = np.vstack([last, words[:-1]])
            states, kept = self._states(inputs, state)
            self._step(inputs, words, numbers.ravel() >= 0, states, kept, n_lanes)
            state, last = states[-1], words[-1]

    def _step(self, inputs, targets, used, states, kept, n_lanes) -> None:
        w, hidden = self.weights, states.shape[2]
        order, sorted_states, classes, places, runs, by_class, by_word, _ = self._output(
            states[1:].reshape(-1, hidden), targets.ravel()
        )
        rows = np.arange(len(order))
        wrong = []
        for probabilities, target in ((by_class, classes), (by_word, places)):
            probabilities[rows, target] -= 1
            if not used.all():
                probabilities *= used[order][:, None]
            wrong.append(probabilities)
        grads = {"class": sorted_states.T @ wrong[0], "class_bias": wrong[0].sum(axis=0)}
        grads["word"], grads["word_bias"] = np.zeros_like(w["word"]), np.zeros_like(w["word_bias"])
        back = wrong[0] @ w["class"].T
        for c, run in runs:
            grads["word"][c] = sorted_states[run].T @ wrong[1][run]
            grads["word_bias"][c] = wrong[1][run].sum(axis=0)
            back[run] += wrong[1][run] @ w["word"][c].T
        from_output = np.empty_like(back)
        from_output[order] = back
        from_output = from_output.reshape(states[1:].shape)

        through = np.empty((*inputs.shape, 3 * hidden), np.float32)
        moved_by = np.empty_like(through)
        later = np.zeros_like(states[0])
        for t in range(len(inputs) - 1, -1, -1):
            before, keep, reset, new, moved = kept[t]
            grad = from_output[t] + later
            inner = grad * (1 - keep) * (1 - new * new)
            through[t, :, :hidden] = grad * (before - new) * keep * (1 - keep)
            through[t, :, hidden : 2 * hidden] = inner * moved * reset * (1 - reset)
            through[t, :, 2 * hidden :] = inner
            moved_by[t] = through[t]
            moved_by[t, :, 2 * hidden :] *= reset
            later = (grad * keep + moved_by[t] @ w["state"].T) * (inputs[t] != END)[:, None]
        befores = np.concatenate([k[0] for k in kept])
        grads["state"] = befores.T @ moved_by.reshape(-1, 3 * hidden)
        self._update(grads, inputs.ravel(), through.reshape(-1, 3 * hidden), n_lanes)

    def _update(self, grads, inputs, through, n_lanes) -> None:
        order = np.argsort(inputs, kind="stable")
        words, starts = np.unique(inputs[order], return_index=True)
        rows = [(name, slice(None), grad) for name, grad in grads.items()]
        rows.append(("input", words, np.add.reduceat(through[order], starts)))
        for name, at, grad in rows:
            grad = grad / n_lanes
            self.squares[name][at] += grad * grad
            self.weights[name][at] -= RATE * grad / np.sqrt(self.squares[name][at])
