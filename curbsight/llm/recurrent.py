"""A bidirectional GRU with attention pooling, and its gradients.

Sequence arrays have shape (step, feature, sequence). Both directions are computed together along an
extra axis, with the second direction running over the reversed steps.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

# States are in [-1, 1]; scaling lets attention focus on one step in hundreds early in training.
_ATTENTION_GAIN = 4


class ForwardCache(NamedTuple):
    """Intermediate values cached by the forward pass for :func:`backward`."""

    inputs: np.ndarray
    live: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    readings: np.ndarray


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Return small random weights, with the gates stacked in reset, update, candidate order."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "gate_bias": (2, 3 * n_hidden, 1),
        "heads": (2, 2 * n_hidden),
        "bias": (1,),
    }
    return {
        name: rng.normal(0, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return np.tanh(x * 0.5) * 0.5 + 0.5


def forward(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray, traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Compute each sequence's log-odds, ignoring padding. Lengths must be at least 1."""
    n_steps, _, n_sequences = inputs.shape
    n = weights["recurrent"].shape[2]
    is_valid = np.arange(n_steps)[:, None, None] < lengths
    inputs, mask = _stack_bidirectional(inputs), _stack_bidirectional(
        is_valid.astype(inputs.dtype)
    )
    state = np.zeros((2, n, n_sequences), inputs.dtype)
    states = np.empty((n_steps, 2 * n, n_sequences), inputs.dtype)
    steps = []
    for t in range(n_steps):
        input_proj = weights["input"] @ inputs[t] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, : 2 * n] + hidden_proj[:, : 2 * n])
        candidate = np.tanh(
            input_proj[:, 2 * n :] + gates[:, :n] * hidden_proj[:, 2 * n :]
        )
        if traced:
            steps.append((state, gates, candidate, hidden_proj[:, 2 * n :]))
        state = state + mask[t] * gates[:, n:] * (candidate - state)
        states[t, :n], states[-1 - t, n:] = state

    scores, step_logits = np.moveaxis(weights["heads"] @ states, 1, 0)
    scores = np.where(is_valid[:, 0], _ATTENTION_GAIN * scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    log_odds = (attention * step_logits).sum(axis=0) + weights["bias"]
    return log_odds, ForwardCache(inputs, mask, steps, states, attention, step_logits)


def backward(
    weights: Weights, cache: ForwardCache, d_log_odds: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_log_odds`` and return the loss gradients for the weights and inputs."""
    n = weights["recurrent"].shape[2]
    d_step_logits = cache.attention * d_log_odds
    pooled = (cache.attention * cache.readings).sum(axis=0)
    d_heads = np.stack(
        [_ATTENTION_GAIN * d_step_logits * (cache.readings - pooled), d_step_logits], 1
    )
    d_states = weights["heads"].T @ d_heads
    d_states = np.stack([d_states[:, :n], d_states[::-1, n:]], axis=1)

    # Compute the gate derivatives for all steps at once; only the state gradient is sequential.
    prev_states, gates, candidate, hidden_proj = map(np.stack, zip(*cache.steps))
    reset, update = gates[:, :, :n], gates[:, :, n:]
    masked_update = cache.live * update
    d_candidate = masked_update * (1 - candidate**2)
    d_reset = d_candidate * hidden_proj * reset * (1 - reset)
    d_update = masked_update * (1 - update) * (candidate - prev_states)
    d_input_proj = np.stack([d_reset, d_update, d_candidate], axis=2)
    d_hidden_proj = np.stack([d_reset, d_update, d_candidate * reset], axis=2)
    recurrent_t = weights["recurrent"].mT.copy()
    d_next = 0
    for t in reversed(range(len(d_states))):
        d_states[t] += d_next
        d_hidden_proj[t] *= d_states[t, :, None]
        d_next = d_states[t] * (1 - masked_update[t]) + recurrent_t @ d_hidden_proj[
            t
        ].reshape(2, 3 * n, -1)
    d_input_proj = (d_input_proj * d_states[:, :, None]).reshape(
        len(d_states), 2, 3 * n, -1
    )

    gradients = {
        "input": (d_input_proj @ cache.inputs.mT).sum(axis=0),
        "recurrent": (d_hidden_proj.reshape(d_input_proj.shape) @ prev_states.mT).sum(
            axis=0
        ),
        "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
        "heads": (d_heads @ cache.states.mT).sum(axis=0),
        "bias": d_log_odds.sum(keepdims=True),
    }
    d_inputs = weights["input"].mT @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


def _stack_bidirectional(sequences: np.ndarray) -> np.ndarray:
    return np.stack([sequences, sequences[::-1]], axis=1)


class Adam:
    """Adam optimiser that updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self.weights, self.n_steps = weights, 0
        self.moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        """Apply one update, using each weight's own learning rate."""
        self.n_steps += 1
        bias_correction = (1 - 0.99**self.n_steps) ** 0.5 / (1 - 0.9**self.n_steps)
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments[name]
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            self.weights[name] -= (
                learning_rates[name]
                * bias_correction
                * mean
                / (np.sqrt(mean_sq) + 1e-5)
            )
