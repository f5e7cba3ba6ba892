"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, feature, window), so every step is a few wide matrix products.
"""

from __future__ import annotations

import numpy as np

from junctura.llm.logistic import sigmoid

Weights = dict[str, np.ndarray]

# Time step order for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize each direction's update gate, reset gate, candidate state and two ``heads``.

    The first head computes attention scores, and the second is the output layer.
    """
    shapes = {
        "from_input": (2, 3 * hidden_size, input_size),
        "from_state": (2, 3 * hidden_size, hidden_size),
        "heads": (2, 2, hidden_size),
    }
    weights = {
        name: rng.normal(0, 0.5 / shape[-1] ** 0.5, shape)
        for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden_size, 1)), "bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def logits(weights: Weights, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the logit of each window, attending only to steps where ``mask`` is true."""
    states = [
        _forward_pass(weights, d, inputs[order]) for d, order in enumerate(_DIRECTIONS)
    ]
    attention, values = _attend(weights, states, mask)
    return (attention * values).sum(axis=0) + weights["bias"]


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    labels: np.ndarray,
    noise_rate: float,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the weights and the inputs.

    ``noise_rate`` is the assumed probability that a negative window is mislabelled as positive.
    """
    caches = ([], [])
    states = [
        _forward_pass(weights, d, inputs[order], caches[d])
        for d, order in enumerate(_DIRECTIONS)
    ]
    attention, values = _attend(weights, states, mask)
    pooled = (attention * values).sum(axis=0)
    probs = sigmoid(pooled + weights["bias"])
    d_logits = (probs - labels * probs / (probs + noise_rate * (1 - probs))) / len(
        labels
    )
    d_heads = np.stack(
        [attention * (values - pooled) * d_logits, attention * d_logits], axis=1
    )
    grads = {name: np.zeros_like(array) for name, array in weights.items()}
    grads["bias"] += d_logits.sum()
    d_inputs = np.zeros_like(inputs)
    for direction, order in enumerate(_DIRECTIONS):
        d_states = weights["heads"][direction].T @ d_heads[order]
        d_input_proj, d_state_proj = _backward_pass(
            weights, direction, states[direction], caches[direction], d_states
        )
        grads["heads"][direction] = _outer_sum(d_heads[order], states[direction][1:])
        grads["from_input"][direction] = _outer_sum(d_input_proj, inputs[order])
        grads["from_state"][direction] = _outer_sum(
            d_state_proj, states[direction][:-1]
        )
        grads["gate_bias"][direction] = d_input_proj.sum(axis=(0, 2))[:, None]
        d_inputs[order] += weights["from_input"][direction].T @ d_input_proj
    return grads, d_inputs


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *array.shape)) for name, array in weights.items()
        }

    def step(self, grads: Weights) -> None:
        self._steps += 1
        for name, gradient in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8
            self._weights[name] -= (
                self._rate * first_moment / (1 - 0.9**self._steps) / denominator
            )


def _forward_pass(
    weights: Weights, direction: int, inputs: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return the hidden states for one direction, including the initial zero state.

    If given, ``cache`` collects the activations needed for backpropagation.
    """
    hidden_size = weights["heads"].shape[-1]
    states = np.zeros((len(inputs) + 1, hidden_size, inputs.shape[-1]), inputs.dtype)
    for step, (step_input, state) in enumerate(zip(inputs, states), start=1):
        input_proj = weights["from_input"][direction] @ step_input
        input_proj += weights["gate_bias"][direction]
        state_proj = weights["from_state"][direction] @ state
        gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
        update = gates[:hidden_size]
        reset = gates[hidden_size:]
        candidate = np.tanh(
            input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
        )
        np.add(state, update * (candidate - state), out=states[step])
        if cache is not None:
            cache.append((update, reset, candidate, state_proj[-hidden_size:]))
    return states


def _attend(
    weights: Weights, states: list, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each step's attention weight and output value, combining both directions."""
    forward, backward = (
        (weights["heads"][d] @ states[d][1:])[order]
        for d, order in enumerate(_DIRECTIONS)
    )
    scores, values = (forward + backward).transpose(1, 0, 2)
    scores = np.where(mask, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), values


def _backward_pass(
    weights: Weights,
    direction: int,
    states: np.ndarray,
    cache: list,
    d_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time to get the gradients of the input and state projections."""
    d_input_proj = []
    d_state_proj = []
    d_recurrent = 0
    for step in reversed(range(len(cache))):
        update, reset, candidate, state_proj = cache[step]
        d_state = d_states[step] + d_recurrent
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - states[step]) * update * (1 - update)
        d_reset = d_candidate * state_proj * reset * (1 - reset)
        d_input_proj.append(np.concatenate([d_update, d_reset, d_candidate]))
        d_state_proj.append(np.concatenate([d_update, d_reset, d_candidate * reset]))
        d_recurrent = (
            d_state * (1 - update)
            + weights["from_state"][direction].T @ d_state_proj[-1]
        )
    return np.array(d_input_proj[::-1]), np.array(d_state_proj[::-1])


def _outer_sum(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
