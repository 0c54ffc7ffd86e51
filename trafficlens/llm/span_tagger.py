"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

It learns from windows of text with a tag for each character and finds tagged
spans in texts of any length: overlapping windows are scored together, the
scores of a character are averaged over its windows, and one Viterbi pass over
the whole stretch settles the tags.
"""

from __future__ import annotations

import numpy as np

WINDOW = 48
_TOGETHER = 1024
_SIGNS = "0abcdefghijklmnopqrstuvwxyz @.-+()_%/,:\n"
_LETTER, _OTHER = len(_SIGNS), len(_SIGNS) + 1
_CODES = np.full(0x250, _OTHER)
_CODES[[i for i in range(0x250) if chr(i).isalpha()]] = _LETTER
_CODES[[ord(c) for c in _SIGNS]] = np.arange(len(_SIGNS))
_CODES[ord("0"):ord("9") + 1] = 0
_CODES[ord("A"):ord("Z") + 1] = np.arange(1, 27)


def character_codes(text: str) -> np.ndarray:
    """A small class for each character; all digits are one class."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return _CODES[np.minimum(points, len(_CODES) - 1)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SpanTagger:
    """Weights by name: for each direction an input table, recurrent weights
    and bias; output weights; start-free CRF transitions."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        self.weights = {"out": draw.normal(0, 0.3, (2 * hidden, tags)), "out_bias": np.zeros(tags),
                        "move": np.zeros((tags, tags))}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = draw.normal(0, 0.3, (_OTHER + 1, 4 * hidden))
            self.weights[f"{side}_back"] = draw.normal(0, 0.3, (hidden, 4 * hidden))
            self.weights[f"{side}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)

    # --- network -----------------------------------------------------------

    def _read(self, codes: np.ndarray, side: str, remember: bool = True) -> tuple[np.ndarray, list]:
        """Hidden states (window, place, hidden) of one direction, and what
        learning needs of each step."""
        w, h = self.weights, self.hidden
        state = cell = np.zeros((len(codes), h))
        states, memory = np.empty((*codes.shape, h)), []
        places = range(codes.shape[1]) if side == "left" else range(codes.shape[1] - 1, -1, -1)
        for t in places:
            z = w[f"{side}_in"][codes[:, t]] + state @ w[f"{side}_back"] + w[f"{side}_bias"]
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, old = state, cell
            cell = gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            state = gates[:, 2 * h:] * squashed
            states[:, t] = state
            if remember:
                memory.append((t, gates, new, old, squashed, before))
        return states, memory

    def _read_back(self, codes: np.ndarray, side: str, memory: list, above: np.ndarray, grads: dict) -> None:
        """Gradients of one direction from those of its hidden states."""
        w, h = self.weights, self.hidden
        d_state = d_cell = np.zeros((len(codes), h))
        d_all = np.empty((*codes.shape, 4 * h))
        back = np.zeros_like(w[f"{side}_back"])
        for t, gates, new, old, squashed, before in reversed(memory):
            enter, keep, leave = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            d_state = d_state + above[:, t]
            d_cell = d_cell + d_state * leave * (1 - squashed**2)
            d_gates = np.concatenate([d_cell * new, d_cell * old, d_state * squashed], axis=1) * gates * (1 - gates)
            dz = np.concatenate([d_gates, d_cell * enter * (1 - new**2)], axis=1)
            back += before.T @ dz
            d_all[:, t] = dz
            d_state, d_cell = dz @ w[f"{side}_back"].T, d_cell * keep
        flat = d_all.reshape(-1, 4 * h)
        grads[f"{side}_back"], grads[f"{side}_bias"] = back, flat.sum(axis=0)
        grads[f"{side}_in"] = np.eye(_OTHER + 1)[codes.ravel()].T @ flat

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (window, place, tag)."""
        both = np.concatenate([self._read(codes, side, remember=False)[0] for side in ("left", "right")], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"]

    # --- learning ------------------------------------------------------------

    def loss_and_gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood of the tags, and its gradients."""
        w, (count, places) = self.weights, codes.shape
        (left, left_memory), (right, right_memory) = self._read(codes, "left"), self._read(codes, "right")
        both = np.concatenate([left, right], axis=2)
        scores, move = both @ w["out"] + w["out_bias"], w["move"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, places):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + move, 1)
        for t in range(places - 2, -1, -1):
            behind[:, t] = _log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        each = np.eye(self.tags)[tags]
        d_scores = (np.exp(ahead + behind - total[:, None, None]) - each) / count
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - total[:, None, None, None])
        seen = np.einsum("bti,btj->ij", each[:, :-1], each[:, 1:])
        truth = (scores * each).sum(axis=(1, 2)) + move[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        grads = {"move": (pairs.sum(axis=(0, 1)) - seen) / count,
                 "out": np.einsum("bth,btk->hk", both, d_scores), "out_bias": d_scores.sum(axis=(0, 1))}
        above = d_scores @ w["out"].T
        self._read_back(codes, "left", left_memory, above[:, :, :self.hidden], grads)
        self._read_back(codes, "right", right_memory, above[:, :, self.hidden:], grads)
        return float((total - truth).mean()), grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 128, rate: float = 0.03,
            seed: int = 7) -> SpanTagger:
        """Adam over random batches of windows."""
        draw = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(codes), batch)
            _, grads = self.loss_and_gradients(codes[rows], tags[rows])
            for name, grad in grads.items():
                grad = np.clip(grad, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad**2
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * (mean[name] / (1 - 0.9**step))
                                       / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8))
        return self

    # --- use -------------------------------------------------------------------

    def tag(self, stretches: list[np.ndarray]) -> list[np.ndarray]:
        """The tag of each character of each stretch (arrays of codes)."""
        half, windows, places = WINDOW // 2, [], []
        for number, codes in enumerate(stretches):
            padded = np.full(-(-len(codes) // half) * half + half, _SIGNS.index(" "))
            padded[:len(codes)] = codes
            for begin in range(0, len(padded) - half, half):
                windows.append(padded[begin:begin + WINDOW])
                places.append((number, begin))
        sums = [np.zeros((len(codes) + WINDOW, self.tags)) for codes in stretches]
        times = [np.zeros((len(codes) + WINDOW, 1)) for codes in stretches]
        for first in range(0, len(windows), _TOGETHER):
            found = self.scores(np.stack(windows[first:first + _TOGETHER]))
            for (number, begin), score in zip(places[first:first + _TOGETHER], found, strict=True):
                sums[number][begin:begin + WINDOW] += score[:len(sums[number]) - begin]
                times[number][begin:begin + WINDOW] += 1
        return [self._best_path(s[:len(c)] / n[:len(c)]) for s, n, c in zip(sums, times, stretches, strict=True)]

    def _best_path(self, scores: np.ndarray) -> np.ndarray:
        best, came = scores[0], np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            ways = best[:, None] + self.weights["move"]
            came[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + scores[t]
        path = np.empty(len(scores), np.int64)
        path[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = came[t, path[t]]
        return path
