"""A NumPy gated recurrent unit (GRU) language model with a class-factored softmax.

Texts are processed in parallel *lanes* (batch slots), one window of time steps at a time. A lane's
hidden state carries over between windows and is reset only at the start of a text. Gradients are
truncated at window boundaries. Arrays have shape (step, feature, lane), so each gate is contiguous.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from mapstead.functions.ragged import offsets

# Terminates every text. As an input, it marks the start of the next text.
END_SYMBOL = 0

MAX_LANES = 512

# Short streams use fewer lanes so that training still performs this many updates.
MIN_UPDATES = 100

# Hidden states lie in [-1, 1], so clipping the weights bounds the logits and prevents exp overflow.
MAX_LOGIT = 80.0

# Adam decay rates for the first and second moments (Kingma and Ba, 2015). Gradients are summed
# over a window; the damping term keeps a symbol seen only once or twice from getting a full update.
MEAN_DECAY, SQUARE_DECAY, DAMPING = 0.9, 0.99, 0.5


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of each softmax matrix is its bias."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass inputs and activations saved for the backward pass."""

    inputs: np.ndarray
    embedded: np.ndarray
    gates: np.ndarray
    recurrent: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    hidden_size = len(state)
    embedded = weights.embedding.take(inputs, axis=0)
    gates = weights.from_input @ embedded.transpose(0, 2, 1)
    gates += weights.gate_bias
    recurrent = np.empty_like(gates)
    prev_states, outputs = np.empty((2, len(inputs), *state.shape), state.dtype)
    carry_mask = (inputs != END_SYMBOL).astype(state.dtype)
    for step, step_gates in enumerate(gates):
        state = np.multiply(state, carry_mask[step], out=prev_states[step])
        state_proj = np.matmul(weights.from_state, state, out=recurrent[step])
        sigmoid_gates = step_gates[: 2 * hidden_size]
        candidate = step_gates[2 * hidden_size :]
        sigmoid_gates += state_proj[: 2 * hidden_size]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        update = sigmoid_gates[:hidden_size]
        reset = sigmoid_gates[hidden_size:]
        candidate += reset * state_proj[2 * hidden_size :]
        np.tanh(candidate, out=candidate)
        state = np.add(state, update * (candidate - state), out=outputs[step])
    return _ForwardCache(inputs, embedded, gates, recurrent, prev_states, outputs)


def _backward(
    weights: Weights, cache: _ForwardCache, d_outputs: np.ndarray, gradient: Weights
) -> None:
    """Backpropagate ``d_outputs`` through the recurrent layer, accumulating into ``gradient``."""
    hidden_size = d_outputs.shape[1]
    d_state = np.zeros_like(d_outputs[0])
    d_gates = np.empty_like(cache.gates[0])
    d_update, d_reset, d_candidate = d_gates.reshape(3, hidden_size, -1)
    d_embedded = np.empty_like(d_outputs)
    carry_mask = (cache.inputs != END_SYMBOL).astype(d_state.dtype)
    for step in reversed(range(len(d_outputs))):
        update, reset, candidate = cache.gates[step].reshape(3, hidden_size, -1)
        d_state += d_outputs[step]
        d_gated = d_state * update
        np.multiply(d_gated, 1 - candidate * candidate, out=d_candidate)
        np.multiply(
            d_gated * (candidate - cache.before[step]), 2 - 2 * update, out=d_update
        )
        d_recurrent = d_candidate * reset
        np.multiply(
            d_recurrent * cache.recurrent[step, 2 * hidden_size :],
            2 - 2 * reset,
            out=d_reset,
        )
        gradient.from_input[:] += d_gates @ cache.embedded[step]
        gradient.gate_bias[:, 0] += d_gates.sum(axis=1)
        np.matmul(weights.from_input.T, d_gates, out=d_embedded[step])
        d_candidate[:] = d_recurrent
        gradient.from_state[:] += d_gates @ cache.before[step].T
        d_state += weights.from_state.T @ d_gates - d_gated
        d_state *= carry_mask[step]
    inputs = cache.inputs.ravel().astype(np.intp)
    for feature, column in enumerate(gradient.embedding.T):
        column += np.bincount(inputs, d_embedded[:, feature].ravel(), len(column))


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the target log-probabilities and the gradient with respect to ``states``.

    Accumulates the weight gradient into ``gradient``. If that is None, the state gradient is None.
    """
    scores = weights @ states.T
    flat_indices = targets * len(targets) + np.arange(len(targets))
    logits = scores.take(flat_indices)
    sum_exp = np.exp(scores, out=scores).sum(axis=0)
    if gradient is None:
        return logits - np.log(sum_exp), None
    scores *= 1 / sum_exp
    scores.ravel()[flat_indices] -= 1
    gradient += scores @ states
    return logits - np.log(sum_exp), scores.T @ weights


def _assign_lanes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Balance texts across lanes. Return (text indices in lane order, descending lane loads)."""
    heap = [(0, lane, []) for lane in range(min(MAX_LANES, len(lengths)))]
    for text_idx in np.argsort(-lengths, kind="stable").tolist():
        load, lane, text_indices = heap[0]
        text_indices.append(text_idx)
        heapq.heapreplace(heap, (load + int(lengths[text_idx]), lane, text_indices))
    loads, _, text_indices = zip(*sorted(heap, reverse=True))
    return np.concatenate(text_indices), np.array(loads)


@dataclass(frozen=True)
class Network:
    """The GRU architecture. The symbols of class ``c`` start at ``class_bounds[c]``."""

    class_bounds: np.ndarray
    hidden: int = 16
    window: int = 16

    @cached_property
    def _shapes(self) -> list[tuple[int, int]]:
        vocab_size = self.class_bounds[-1]
        num_classes = len(self.class_bounds) - 1
        dim = self.hidden
        gru_shapes = [(3 * dim, dim), (3 * dim, dim), (3 * dim, 1)]
        return [
            (vocab_size, dim),
            *gru_shapes,
            (num_classes, dim + 1),
            (vocab_size, dim + 1),
        ]

    @cached_property
    def _class_of(self) -> np.ndarray:
        sizes = np.diff(self.class_bounds)
        return np.repeat(
            np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
        )

    def weights(self, parameters: np.ndarray) -> Weights:
        """Split a flat parameter vector into weight matrix views."""
        ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        return Weights(*map(np.reshape, np.split(parameters, ends[:-1]), self._shapes))

    def initial(self, frequencies: np.ndarray) -> np.ndarray:
        """Initialize parameters as a unigram model, with update gates biased to retain state."""
        parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        weights = self.weights(parameters)
        rng = np.random.default_rng(0)
        for matrix in weights.embedding, weights.from_input, weights.from_state:
            matrix[:] = rng.normal(0, 0.7 / np.sqrt(self.hidden), matrix.shape)
        weights.gate_bias[: self.hidden, 0] = np.linspace(-1.5, 1, self.hidden)
        class_frequencies = np.add.reduceat(frequencies, self.class_bounds[:-1])
        weights.to_class[:, -1] = np.log(class_frequencies / class_frequencies.sum())
        weights.to_symbol[:, -1] = np.log(
            frequencies / class_frequencies[self._class_of]
        )
        return parameters

    def advance(
        self,
        weights: Weights,
        symbols: np.ndarray,
        state: np.ndarray,
        gradient: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Predict each row of ``symbols`` from prior rows. Return (log-probabilities, final state).

        If ``gradient`` is given, the negative log-likelihood gradient is accumulated into it.
        """
        cache = _forward(weights, symbols[:-1], state)
        num_steps, hidden_size, num_lanes = cache.after.shape
        classes = self._class_of[symbols[1:].ravel()]
        order = np.argsort(classes, kind="stable")
        classes = classes[order].astype(np.intp)
        targets = symbols[1:].take(order).astype(np.intp)
        states = np.ones((num_steps, num_lanes, hidden_size + 1), state.dtype)
        states[..., :hidden_size] = cache.after.transpose(0, 2, 1)
        states = states.reshape(-1, hidden_size + 1).take(order, axis=0)

        log_probs, d_states = _softmax(
            weights.to_class, states, classes, gradient and gradient.to_class
        )
        class_offsets = np.searchsorted(
            classes, np.arange(len(self.class_bounds))
        ).tolist()
        for (start, end), (symbol_start, symbol_end) in zip(
            pairwise(class_offsets), pairwise(self.class_bounds.tolist())
        ):
            if start < end and symbol_end - symbol_start > 1:
                symbol_log_probs, d_symbol_states = _softmax(
                    weights.to_symbol[symbol_start:symbol_end],
                    states[start:end],
                    targets[start:end] - symbol_start,
                    gradient and gradient.to_symbol[symbol_start:symbol_end],
                )
                log_probs[start:end] += symbol_log_probs
                if gradient:
                    d_states[start:end] += d_symbol_states

        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        if gradient:
            d_outputs = d_states.take(inverse, axis=0).reshape(
                num_steps, num_lanes, -1
            )[..., :hidden_size]
            _backward(
                weights,
                cache,
                np.ascontiguousarray(d_outputs.transpose(0, 2, 1)),
                gradient,
            )
        return log_probs[inverse].reshape(num_steps, num_lanes), cache.after[-1]

    def train(
        self, parameters: np.ndarray, stream: np.ndarray, rate: float
    ) -> np.ndarray:
        """Return the parameters after one epoch of truncated BPTT over concatenated texts."""
        num_lanes = int(
            np.clip(len(stream) // (self.window * MIN_UPDATES), 1, MAX_LANES)
        )
        num_steps = -(-len(stream) // num_lanes)
        # The stream ends with END_SYMBOL, so indices can safely wrap around to fill all lanes.
        symbols = stream.take(
            np.arange(-1, num_steps)[:, None] + num_steps * np.arange(num_lanes),
            mode="wrap",
        )
        parameters = parameters.copy()
        flat_grad, first_moment, second_moment = np.zeros(
            (3, len(parameters)), parameters.dtype
        )
        weights = self.weights(parameters)
        gradient = self.weights(flat_grad)
        state = np.zeros((self.hidden, num_lanes), parameters.dtype)
        max_weight = MAX_LOGIT / 2 / self.hidden
        for iteration, step in enumerate(range(0, num_steps, self.window), 1):
            flat_grad[:] = 0
            _, state = self.advance(
                weights, symbols[step : step + self.window + 1], state, gradient
            )
            first_moment += (1 - MEAN_DECAY) * (flat_grad - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (
                flat_grad * flat_grad - second_moment
            )
            denominator = (
                np.sqrt(second_moment / (1 - SQUARE_DECAY**iteration)) + DAMPING
            )
            parameters -= rate * (1 - step / num_steps) * first_moment / denominator
            for softmax_weights in weights.to_class[:, :-1], weights.to_symbol[:, :-1]:
                softmax_weights.clip(-max_weight, max_weight, out=softmax_weights)
        return parameters

    def log_likelihoods(
        self, parameters: np.ndarray, stream: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood (natural log) of each complete text in a stream."""
        lengths = np.diff(bounds)
        order, loads = _assign_lanes(lengths)
        stream = np.concatenate([stream[bounds[i] : bounds[i + 1]] for i in order])
        log_probs = np.zeros(len(stream), parameters.dtype)
        weights = self.weights(parameters)
        lane_starts = offsets(loads)
        state = np.zeros((self.hidden, len(loads)), parameters.dtype)
        start = 0
        while num_lanes := np.count_nonzero(loads > start):
            # Widen the window as lanes finish, to keep the arrays large.
            steps = start + np.arange(
                -1, min(self.window * MAX_LANES // num_lanes, loads[0] - start)
            )
            indices = lane_starts[:num_lanes] + steps[:, None]
            window_log_probs, state = self.advance(
                weights, stream.take(indices, mode="wrap"), state[:, :num_lanes]
            )
            in_lane = steps[1:, None] < loads[:num_lanes]
            log_probs[indices[1:][in_lane]] = window_log_probs[in_lane]
            start = steps[-1] + 1
        totals = np.empty(len(lengths))
        totals[order] = np.add.reduceat(
            log_probs, offsets(lengths[order])[:-1], dtype=np.float64
        )
        return totals
