"""A character-level BiLSTM-CRF sequence tagger (Huang et al., 2015), implemented in NumPy.

Uses BIO tags: 0 is O, and span kind ``k`` has B tag ``2k + 1`` and I tag ``2k + 2``. Arrays are
time-major with the batch axis last, so one time step for a batch of windows is one matrix product.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from marketgraph.llm import arrays

# Texts are processed in sliding windows that overlap by two margins. Each character is scored by
# the one window in which it has a full margin of context on both sides.
WINDOW, MARGIN = 320, 24

# The vocabulary is the ASCII characters, an out-of-vocabulary symbol and a padding symbol.
_OTHER, _BEYOND = 128, 129
_CHARACTER_CLASSES = (
    string.ascii_lowercase + chr(_OTHER),
    string.ascii_uppercase,
    string.digits,
    string.hexdigits,
    string.punctuation,
    string.whitespace + chr(_BEYOND),
)
_WINDOW_BATCH_SIZE = 1024
_TRAINING_WINDOW, _TRAINING_BATCH = 96, 64


class Span(NamedTuple):
    """A labelled range of code points, end exclusive."""

    kind: str
    start: int
    end: int


class Tagger:
    """Sequence tagger that detects spans of the given kinds. Call :meth:`fit` before use."""

    def __init__(
        self, kinds: Sequence[str], hidden: int = 8, width: int = 6, seed: int = 0
    ):
        self.kinds, self._hidden = tuple(kinds), hidden
        self._random = np.random.default_rng(seed)
        tag = np.arange(2 * len(kinds) + 1)
        self._allowed = (
            (tag % 2 == 1) | (tag == 0) | ((tag[:, None] + 1) // 2 == tag // 2)
        )
        # Sum symbol and character class embeddings so that rare symbols share learned parameters.
        classes = [
            [chr(symbol) in chars for chars in _CHARACTER_CLASSES]
            for symbol in range(_BEYOND + 1)
        ]
        self._traits = np.hstack([np.eye(_BEYOND + 1), classes], dtype=np.float32)
        shapes = {
            "embedding": (self._traits.shape[1], width),
            "gates": (2, 4 * hidden, hidden + width + 1),
            "output": (len(tag), 2 * hidden + 1),
            "transitions": (len(tag), len(tag)),
        }
        self.weights = {
            name: self._random.normal(0, 0.15, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        self.weights["gates"][:, hidden : 2 * hidden, -1] += 0.75

    def fit(
        self, examples: Sequence[tuple[str, Sequence[Span]]], steps: int = 500
    ) -> Tagger:
        """Train with Adam to maximise the likelihood of random windows of labelled texts."""
        symbols, starts, _ = _encode_with_padding([text for text, _ in examples], gap=4)
        tags = np.zeros(len(symbols), np.int64)
        for start, (_, spans) in zip(starts, examples):
            for span in spans:
                tags[start + span.start : start + span.end] = (
                    2 * self.kinds.index(span.kind) + 2
                )
                tags[start + span.start] -= 1
        first_moment = dict.fromkeys(self.weights, 0.0)
        second_moment = dict.fromkeys(self.weights, 0.0)
        for step in range(1, steps + 1):
            window_starts = self._random.integers(len(symbols), size=_TRAINING_BATCH)
            indices = (window_starts + np.arange(_TRAINING_WINDOW)[:, None]) % len(
                symbols
            )
            gradients = self.loss_and_gradients(symbols[indices], tags[indices])[1]
            grad_norm = np.sqrt(sum(np.sum(grad**2) for grad in gradients.values()))
            learning_rate = 0.03 * min(1, 2 * (1 - step / (steps + 1)))
            for name, gradient in gradients.items():
                clipped = gradient / max(1, 5 * grad_norm)
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * clipped
                second_moment[name] = 0.98 * second_moment[name] + 0.02 * clipped**2
                denominator = np.sqrt(second_moment[name] / (1 - 0.98**step)) + 1e-6
                self.weights[name] -= (
                    learning_rate * first_moment[name] / (1 - 0.9**step) / denominator
                )
        return self

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans on the Viterbi path through each full text."""
        scores, offsets = self.scores(texts)
        tags = self.best_paths(scores, offsets)
        starts = np.flatnonzero(tags & 1)
        tagged_runs = arrays.runs(tags > 0, np.append(starts, len(tags)))
        spans = [[] for _ in texts]
        for start, end in zip(tagged_runs.starts.tolist(), tagged_runs.ends.tolist()):
            text_idx = np.searchsorted(offsets, start, "right") - 1
            base = int(offsets[text_idx])
            spans[text_idx].append(
                Span(self.kinds[tags[start] // 2], start - base, end - base)
            )
        return spans

    def scores(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return emission scores for each tag and character, and the offsets of the texts."""
        stride = WINDOW - 2 * MARGIN
        symbols, starts, lengths = _encode_with_padding(texts, gap=WINDOW)
        counts = -(-lengths // stride)
        window_offsets = arrays.expand_ranges(np.zeros_like(counts), counts) * stride
        window_starts = np.repeat(starts, counts) + window_offsets - MARGIN
        remaining = np.repeat(lengths, counts) - window_offsets
        parts = [np.empty((len(self._allowed), 0), np.float32)]
        for start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            inputs = self._read(
                symbols[window_starts[batch] + np.arange(WINDOW)[:, None]]
            )
            emissions = self.weights["output"] @ self._states(inputs, MARGIN)
            by_window = emissions.transpose(1, 2, 0).reshape(len(self._allowed), -1)
            parts.append(
                by_window.compress(
                    (np.arange(stride) < remaining[batch, None]).ravel(), axis=1
                )
            )
        return np.concatenate(parts, axis=1), arrays.lengths_to_offsets(lengths)

    def transitions(self) -> np.ndarray:
        """Return the transition score matrix, with invalid transitions masked to ``-inf``."""
        return np.where(self._allowed, self.weights["transitions"], -np.inf)

    def best_paths(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi path of each text, assuming an O tag before and after it.

        The path includes a run of spans only if it outscores the all-O path. ``gain`` is an upper
        bound on each character's contribution to that difference, so only ranges with a positive
        total gain need to be decoded.
        """
        transitions = self.transitions()
        transitions -= transitions[0, 0]
        max_transition_gain = max(
            transitions[1:, 1:].max(),
            transitions[0, 1:].max() + transitions[1:, 0].max(),
        )
        gain = scores[1:].max(axis=0) - scores[0] + max_transition_gain
        tags = np.zeros(len(gain), np.uint8)
        for text_idx in np.unique(
            np.searchsorted(offsets, np.flatnonzero(gain > 0), "right") - 1
        ):
            text_slice = slice(offsets[text_idx], offsets[text_idx + 1])
            prefix_sums = np.append(0, np.cumsum(gain[text_slice], dtype=float))
            is_candidate = np.maximum.accumulate(prefix_sums[:0:-1])[
                ::-1
            ] > np.minimum.accumulate(prefix_sums[:-1])
            candidates = arrays.runs(is_candidate, np.array([0, len(is_candidate)]))
            for start, end in zip(
                candidates.starts + text_slice.start, candidates.ends + text_slice.start
            ):
                tags[start:end] = viterbi(scores[:, start:end].T, transitions)
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, dict]:
        """Return the per-character negative log likelihood and gradients for tagged windows.

        The loss is the CRF loss plus a per-character cross-entropy term. Without the second term,
        plain text would score as high inside a span as outside, and only the transition cost of
        starting a span would keep it tagged O. Decoding could then not skip any characters.
        """
        hidden = self._hidden
        weights = self.weights
        tape = []
        inputs = self._read(symbols, tape)
        states = self._states(inputs, 0)
        loss, d_scores, d_transitions = _loss_and_gradients(
            weights["output"] @ states, self.transitions(), tags
        )
        d_states = weights["output"].T @ d_scores
        d_outputs = np.stack([d_states[:, :hidden], d_states[::-1, hidden:-1]], axis=1)

        gates, prev_cell, tanh_cell = map(np.stack, zip(*tape))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        d_gates = np.stack(
            [
                2 * input_gate * (1 - input_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * prev_cell,
                2 * output_gate * (1 - output_gate) * tanh_cell,
                (1 - candidate**2) * input_gate,
            ],
            axis=2,
        )
        d_state_d_cell = output_gate * (1 - tanh_cell**2)
        gate_weights_t = weights["gates"].transpose(0, 2, 1)
        d_gates_flat = d_gates.reshape(gates.shape)
        d_inputs = np.zeros_like(inputs)
        d_cell = 0
        for t in range(len(symbols) - 1, -1, -1):
            d_state = d_outputs[t] + d_inputs[t + 1, :, :hidden]
            d_cell = d_cell + d_state * d_state_d_cell[t]
            d_gates[t, :, :2] *= d_cell[:, None]
            d_gates[t, :, 2] *= d_state
            d_gates[t, :, 3] *= d_cell
            np.matmul(gate_weights_t, d_gates_flat[t], out=d_inputs[t])
            d_cell *= forget_gate[t]

        d_embedded = d_inputs[:-1, 0, hidden:-1] + d_inputs[-2::-1, 1, hidden:-1]
        d_symbols = [
            np.bincount(symbols.ravel(), grad.ravel(), _BEYOND + 1)
            for grad in d_embedded.transpose(1, 0, 2)
        ]
        grad_sums = {
            "embedding": (d_symbols @ self._traits).T,
            "gates": (d_gates_flat @ inputs[:-1].transpose(0, 1, 3, 2)).sum(axis=0),
            "output": (d_scores @ states.transpose(0, 2, 1)).sum(axis=0),
            "transitions": d_transitions,
        }
        return loss / tags.size, {
            name: total / tags.size for name, total in grad_sums.items()
        }

    def _read(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run the BiLSTM. Each step's input is the previous state, an embedding and a bias term."""
        hidden = self._hidden
        weights = self.weights["gates"]
        inputs = np.empty(
            (len(symbols) + 1, 2, weights.shape[2], symbols.shape[1]), weights.dtype
        )
        embeddings = (self._traits @ self.weights["embedding"]).T.take(symbols, axis=1)
        inputs[:-1, 0, hidden:-1] = inputs[-2::-1, 1, hidden:-1] = embeddings.transpose(
            1, 0, 2
        )
        inputs[0, :, :hidden], inputs[:, :, -1] = 0, 1
        cell = np.zeros_like(inputs[0, :, :hidden])
        for t in range(len(symbols)):
            gates = weights @ inputs[t]
            np.tanh(gates, out=gates)
            sigmoid_gates = gates[:, : 3 * hidden]
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, hidden, -1
            ).swapaxes(0, 1)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            np.multiply(output_gate, tanh_cell, out=inputs[t + 1, :, :hidden])
            if tape is not None:
                tape.append((gates, prev_cell, tanh_cell))
        return inputs

    def _states(self, inputs: np.ndarray, margin: int) -> np.ndarray:
        """Concatenate forward and backward hidden states and a bias term, excluding the margins."""
        hidden = self._hidden
        inner = slice(margin, len(inputs) - 1 - margin)
        parts = inputs[1:, 0, :hidden], inputs[:0:-1, 1, :hidden], inputs[1:, 0, -1:]
        return np.concatenate([part[inner] for part in parts], axis=1)


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> list[int]:
    """Return the highest-scoring tag sequence, assuming an O tag before and after it."""
    best_scores = transitions[0] + scores[0].astype(float)
    backpointers = []
    for row in scores[1:]:
        candidates = best_scores[:, None] + transitions
        backpointers.append(candidates.argmax(axis=0))
        best_scores = candidates.max(axis=0) + row
    path = [np.argmax(best_scores + transitions[:, 0])]
    for prev_tags in reversed(backpointers):
        path.append(prev_tags[path[-1]])
    return path[::-1]


def _encode_with_padding(
    texts: Sequence[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts with ``gap`` padding around each, returning symbols, text starts and lengths."""
    lengths = np.array([len(text) for text in texts], np.int64)
    offsets = arrays.lengths_to_offsets(lengths + gap) + gap
    symbols = np.full(offsets[-1], _BEYOND, np.uint8)
    for start, text in zip(offsets, texts):
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols[start : start + len(text)] = np.minimum(code_points, _OTHER)
    return symbols, offsets[:-1], lengths


def _loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Compute the total loss and its score and transition gradients using forward-backward."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(np.maximum(shifted, -30))
    exp_transitions = np.exp(transitions)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty_like(exp_scores[:, :1])
    for t in range(len(scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    weighted_backward = exp_scores / scale
    for t in range(len(scores) - 1, 0, -1):
        weighted_backward[t] *= backward[t]
        backward[t - 1] = exp_transitions @ weighted_backward[t]
    one_hot = tags[:, None] == np.arange(len(transitions))[:, None]
    observed_counts = np.bincount(
        (tags[:-1] * len(transitions) + tags[1:]).ravel(), minlength=transitions.size
    )
    expected_counts = exp_transitions * (
        forward[:-1] @ weighted_backward[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    softmax_norm = exp_scores.sum(axis=1, keepdims=True)
    loss = (
        np.log(scale * softmax_norm).sum()
        - 2 * shifted[one_hot].sum()
        - transitions[tags[:-1], tags[1:]].sum()
    )
    d_scores = (forward * backward - one_hot) + (exp_scores / softmax_norm - one_hot)
    return loss, d_scores, expected_counts - observed_counts.reshape(transitions.shape)
