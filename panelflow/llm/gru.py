"""A NumPy GRU language model with a class-factored softmax.

Sequences are batched into parallel *lanes* (the batch dimension). Arrays are laid out as ``[step, unit, lane]``.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from panelflow.llm.batches import index_ranges, lengths_to_offsets

END_TOKEN_ID = 0
WINDOW_STEPS = 32
MAX_LANES = 256

_MAX_EXPONENT = 60
_LN_2 = math.log(2)

Weights = dict[str, np.ndarray]


class _ForwardCache(NamedTuple):
    """Activations from one window's forward pass, cached for backpropagation."""

    embedded: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    previous: np.ndarray
    states: np.ndarray


@dataclass
class GruModel:
    """GRU language model where P(token | history) = P(class | state) * P(token | class, state).

    Each class is the range of token ids between two ``class_offsets``, so a prediction needs only two
    small softmaxes. ``END_TOKEN_ID`` terminates a document and resets the hidden state.
    """

    weights: Weights
    class_offsets: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, hidden: int, classes: int, seed: int = 0
    ) -> "GruModel":
        """Initialise a model that predicts the unigram distribution given by ``frequencies``.

        Classes are balanced by total square-root frequency, which puts frequent tokens in small classes.
        """
        cum_mass = np.cumsum(np.sqrt(frequencies))
        offsets = np.unique(
            [
                *np.searchsorted(cum_mass, cum_mass[-1] * np.arange(classes) / classes),
                len(cum_mass),
            ]
        )
        class_totals = np.add.reduceat(frequencies, offsets[:-1])
        rng = np.random.default_rng(seed)

        def init_softmax_layer(probs: np.ndarray) -> np.ndarray:
            return np.column_stack([np.zeros((len(probs), hidden)), np.log(probs)])

        weights = {
            "embedding": rng.normal(0, 0.3, (len(frequencies), hidden)),
            "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
            # Initialise the update gate biases for memory timescales from one to about twenty tokens.
            "bias": np.concatenate([np.linspace(-1, 3, hidden), np.zeros(2 * hidden)])[
                :, None
            ],
            "classes": init_softmax_layer(class_totals / class_totals.sum()),
            "tokens": init_softmax_layer(
                frequencies / np.repeat(class_totals, np.diff(offsets))
            ),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            offsets,
        )

    def blank_state(self, lanes: int) -> np.ndarray:
        """Return the zero hidden state used at the start of a document."""
        recurrent = self.weights["recurrent"]
        return np.zeros((recurrent.shape[1], lanes), recurrent.dtype)

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each concatenated document. All must end with ``END_TOKEN_ID``.

        Each document is assigned to a single lane, so its hidden state carries over between windows.
        """
        lanes = min(MAX_LANES, -(-len(tokens) // lengths.max()))
        starts, steps = _pack_lanes(lengths, lanes)
        padded = np.full(lanes * steps, END_TOKEN_ID, tokens.dtype)
        padded[index_ranges(starts, lengths)] = tokens
        targets = padded.reshape(lanes, steps)
        inputs = np.roll(padded, 1).reshape(lanes, steps)
        log_probs = np.empty((lanes, steps), np.float32)
        state = self.blank_state(lanes)
        for step in range(0, steps, WINDOW_STEPS):
            window = slice(step, step + WINDOW_STEPS)
            states = self._forward(inputs[:, window].T, state).states
            log_probs[:, window] = self._predict(states, targets[:, window].T)[0].T
            state = states[-1]
        token_log_probs = log_probs.ravel()[index_ranges(starts, lengths)]
        return np.add.reduceat(
            token_log_probs, lengths_to_offsets(lengths)[:-1], dtype=np.float64
        )

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return a window's negative log likelihood, its gradients, and the final hidden state.

        Backpropagation is truncated at the start of the window.
        """
        cache = self._forward(inputs, state)
        gradients = {"tokens": np.zeros_like(self.weights["tokens"])}
        log_probs, d_states = self._predict(cache.states, targets, gradients)
        return (
            -log_probs.sum(),
            gradients | self._backward(inputs, cache, d_states),
            cache.states[-1],
        )

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        hidden = len(state)
        recurrent = self.weights["recurrent"]
        embedded = self.weights["embedding"].take(inputs, axis=0)
        bias = np.repeat(self.weights["bias"], state.shape[1], axis=1)
        state_mask = (inputs != END_TOKEN_ID).astype(state.dtype, order="C")
        gates = np.empty((len(inputs), *bias.shape), state.dtype)
        gated_proj, prev_states, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step in range(len(inputs)):
            np.add(self.weights["input"] @ embedded[step].T, bias, out=gates[step])
            prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
            hidden_proj = recurrent @ prev_state
            sigmoid_gates = gates[step, : 2 * hidden]
            candidate = gates[step, 2 * hidden :]
            sigmoid_gates += hidden_proj[: 2 * hidden]
            _sigmoid(sigmoid_gates)
            candidate += np.multiply(
                sigmoid_gates[hidden:], hidden_proj[2 * hidden :], out=gated_proj[step]
            )
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=states[step])
            state *= sigmoid_gates[:hidden]
            state += candidate
        return _ForwardCache(embedded, gates, gated_proj, prev_states, states)

    def _backward(
        self, inputs: np.ndarray, cache: _ForwardCache, d_states: np.ndarray
    ) -> Weights:
        steps, hidden, lanes = cache.states.shape
        state_mask = (inputs != END_TOKEN_ID).astype(d_states.dtype)
        gradients = {
            name: np.zeros_like(self.weights[name]) for name in ("input", "recurrent")
        }
        d_gates, d_bias = np.zeros((2, 3 * hidden, lanes), d_states.dtype)
        d_update, d_reset, d_candidate_proj = d_gates.reshape(3, hidden, lanes)
        d_embedded = np.empty((hidden, steps, lanes), d_gates.dtype)
        d_carry = 0
        # Process one step at a time: its arrays fit in the CPU cache, while a whole window's would not.
        for step in reversed(range(steps)):
            update, reset, candidate = cache.gates[step].reshape(3, hidden, lanes)
            d_state = d_states[step] + d_carry
            d_prev_direct = d_state * update
            d_candidate = d_state - d_prev_direct
            d_pre_tanh = d_candidate * (1 - candidate * candidate)
            np.multiply(d_candidate, cache.states[step] - candidate, out=d_update)
            np.multiply(d_pre_tanh, reset, out=d_candidate_proj)
            np.multiply(
                d_pre_tanh - d_candidate_proj, cache.recalled[step], out=d_reset
            )
            gradients["recurrent"] += d_gates @ cache.previous[step].T
            d_carry = (
                self.weights["recurrent"].T @ d_gates + d_prev_direct
            ) * state_mask[step]
            d_candidate_proj[:] = d_pre_tanh
            gradients["input"] += d_gates @ cache.embedded[step]
            d_bias += d_gates
            d_embedded[:, step] = self.weights["input"].T @ d_gates
        ids = inputs.ravel().astype(np.intp)
        vocab_size = len(self.weights["embedding"])
        d_embedding_table = np.array(
            [np.bincount(ids, unit.ravel(), vocab_size) for unit in d_embedded],
            d_gates.dtype,
        )
        return gradients | {
            "embedding": d_embedding_table.T.copy(),
            "bias": d_bias.sum(axis=1, keepdims=True),
        }

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradients: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. If ``gradients`` is given, fill it and also return state gradients."""
        steps, hidden, lanes = states.shape
        class_sizes = np.diff(self.class_offsets)
        classes = np.repeat(
            np.arange(len(class_sizes), dtype=np.int16), class_sizes
        ).take(targets.ravel())
        order = np.argsort(classes, kind="stable")
        target_ids = targets.ravel()[order].astype(np.intp)
        classes = classes[order].astype(np.intp)
        features = np.ones((steps, lanes, hidden + 1), states.dtype)
        features[:, :, :hidden] = states.transpose(0, 2, 1)
        features = features.reshape(-1, hidden + 1).take(order, axis=0)

        learning = gradients is not None
        # Features lie in [-1, 1], so each logit is bounded by the L1 norm of its weights.
        logit_bound = max(
            np.abs(self.weights[name]).sum(axis=1).max()
            for name in ("classes", "tokens")
        )
        softmax = partial(
            _softmax, learning=learning, shifted=logit_bound > _MAX_EXPONENT
        )
        log_probs, d_layer, d_states = softmax(
            self.weights["classes"], features, classes
        )
        if learning:
            gradients["classes"] = d_layer
        row_bounds = pairwise(
            np.searchsorted(classes, np.arange(len(class_sizes) + 1)).tolist()
        )
        for (low, high), (row_start, row_end) in zip(
            pairwise(self.class_offsets.tolist()), row_bounds, strict=True
        ):
            if high - low > 1 and row_end > row_start:
                layer = self.weights["tokens"][low:high]
                rows = slice(row_start, row_end)
                log_probs_in_class, d_layer, d_states_in_class = softmax(
                    layer, features[rows], target_ids[rows] - low
                )
                log_probs[rows] += log_probs_in_class
                if learning:
                    gradients["tokens"][low:high] = d_layer
                    d_states[rows] += d_states_in_class

        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        if learning:
            d_states = (
                d_states.take(inverse, axis=0)
                .reshape(steps, lanes, -1)
                .transpose(0, 2, 1)[:, :hidden]
                .copy()
            )
        return log_probs[inverse].reshape(steps, lanes), d_states


class Trainer:
    """Trains a copy of a model with Adam, taking one optimiser step per window."""

    def __init__(self, model: GruModel, learning_rate: float):
        self.model = GruModel(
            {name: values.copy() for name, values in model.weights.items()},
            model.class_offsets,
        )
        self._learning_rate = learning_rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in model.weights.items()
        }

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over concatenated documents, split into lanes of equal length."""
        lanes = int(np.clip(len(tokens) // (16 * WINDOW_STEPS), 1, MAX_LANES))
        shape = (lanes, -(-len(tokens) // lanes))
        targets = np.resize(tokens, shape).T.copy()
        inputs = np.resize(np.roll(tokens, 1), shape).T.copy()
        state = self.model.blank_state(lanes)
        for step in range(0, len(targets), WINDOW_STEPS):
            window = slice(step, step + WINDOW_STEPS)
            _, gradients, state = self.model.gradients(
                inputs[window], targets[window], state
            )
            self._descend(gradients)

    def _descend(self, gradients: Weights) -> None:
        self._steps += 1
        step_size = (
            self._learning_rate
            * (1 - 0.99**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            # Add an epsilon so the moments of unused tokens don't decay into the slow denormal range.
            gradient += 1e-12
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.model.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 0.05)
            )


def _sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _softmax(
    layer: np.ndarray,
    features: np.ndarray,
    wanted: np.ndarray,
    learning: bool,
    shifted: bool,
):
    """Return log probabilities of the ``wanted`` targets, plus layer and feature gradients if ``learning``.

    The logits are the largest array, so they are never normalised, and their max is subtracted only if ``shifted``.
    """
    target_indices = wanted * len(wanted) + np.arange(len(wanted))
    logits = (layer / _LN_2) @ features.T
    if shifted:
        logits -= logits.max(axis=0)
    log_probs = logits.take(target_indices) * _LN_2
    sum_exp = np.ones(len(layer), layer.dtype) @ np.exp2(logits, out=logits)
    log_probs -= np.log(sum_exp)
    if not learning:
        return log_probs, None, None
    logits.ravel()[target_indices] -= sum_exp
    scales = (1 / sum_exp)[:, None]
    return log_probs, logits @ (features * scales), (logits.T @ layer) * scales


def _pack_lanes(lengths: np.ndarray, lanes: int) -> tuple[np.ndarray, int]:
    """Assign documents, longest first, to the least-loaded lane. Return flat start offsets and the lane length."""
    lane_heap = [(0, lane) for lane in range(lanes)]
    positions = np.empty((len(lengths), 2), np.int64)
    for doc_index in np.argsort(-lengths, kind="stable").tolist():
        positions[doc_index] = offset, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (offset + int(lengths[doc_index]), lane))
    steps = max(lane_heap)[0]
    return positions[:, 1] * steps + positions[:, 0], steps
