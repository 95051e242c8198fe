"""NumPy training and inference for a bidirectional GRU that labels each input byte.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). Inputs are token arrays of shape
``[step, window]``. Both directions are computed together, vectorised along a separate axis.
"""

from typing import NamedTuple

import numpy as np

# Padding token used past the end of a text. It forces the update gate to 0, leaving the hidden state unchanged.
PADDING = 256
_VOCAB_SIZE = 257
_UPDATE, _RESET, _CANDIDATE = range(3)


class Network(NamedTuple):
    """GRU weights, or their gradients, which have the same shapes.

    Attributes:
        inputs: Input-to-hidden weights, including biases, with shape ``[gate, direction, token, unit]``.
        recurrent: Hidden-to-hidden weights with shape ``[gate, direction, unit, unit]``.
        output: Hidden-to-output weights with shape ``[direction, label, unit]``.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


def init_network(units: int, n_labels: int, rng: np.random.Generator) -> Network:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = init_weights(0.2, 3, 2, _VOCAB_SIZE, units)
    # Vary the update gate bias so that units start with different memory timescales.
    inputs[_UPDATE] += np.linspace(-1.5, 1, units, dtype=np.float32)
    inputs[_UPDATE, :, PADDING] = -1e4
    return Network(
        inputs,
        init_weights(0.5 / units**0.5, 3, 2, units, units),
        init_weights(0.1, 2, n_labels, units),
    )


def predict_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return label probabilities with shape ``[label, step, window]``, masked to 0 at padded positions."""
    return _softmax(network, _compute_hidden_states(network, tokens)) * (
        tokens != PADDING
    )


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the mean per-byte cross-entropy through time, given one label per window."""
    cache: list[tuple] = []
    states = _compute_hidden_states(network, tokens, cache)
    _, steps, n_windows, units = states.shape
    mask = tokens != PADDING
    d_logits = _softmax(network, states)
    d_logits[labels, :, np.arange(n_windows)] -= 1
    d_logits *= mask / mask.sum()
    d_logits = d_logits.reshape(-1, steps * n_windows)
    d_states = (d_logits.T @ network.output).reshape(states.shape)

    d_gates = np.empty((3, 2, steps, n_windows, units), states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = np.zeros((2, n_windows, units), states.dtype)
    recurrent_t = network.recurrent.swapaxes(-1, -2).copy()
    for step in reversed(range(steps)):
        prev_state, (update, reset, candidate), candidate_proj = cache[step]
        d_state[0] += d_states[0, step]
        d_state[1] += d_states[1, -1 - step]
        d_candidate = d_state * update * (1 - candidate**2)
        d_update = d_state * (candidate - prev_state) * 2 * update * (1 - update)
        d_reset = d_candidate * candidate_proj * 2 * reset * (1 - reset)
        d_gates[:, :, step] = d_state_proj = np.stack([d_update, d_reset, d_candidate])
        d_state_proj[_CANDIDATE] *= reset
        d_recurrent += prev_state.swapaxes(-1, -2) @ d_state_proj
        d_state = d_state * (1 - update) + (d_state_proj @ recurrent_t).sum(axis=0)

    unique_tokens = np.unique(tokens)
    one_hot = (
        np.stack([tokens, tokens[::-1]]).reshape(2, 1, -1) == unique_tokens[:, None]
    )
    d_inputs = np.zeros_like(network.inputs)
    d_inputs[:, :, unique_tokens] = one_hot.astype(states.dtype) @ d_gates.reshape(
        3, 2, -1, units
    )
    return Network(d_inputs, d_recurrent, d_logits @ states.reshape(2, -1, units))


def train(
    tokens: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 48,
    lr: float = 0.03,
) -> Network:
    """Train a network using Adam with learning rate decay. Training is deterministic for the same examples."""
    rng = np.random.default_rng(0)
    network = init_network(units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=batch_size)
        grads = compute_gradients(network, tokens[:, batch_idx], labels[batch_idx])
        grad_norm = sum(float((grad**2).sum()) for grad in grads) ** 0.5
        step_size = (
            lr
            * min(1, 2 * (steps + 1 - step) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad /= max(grad_norm, 1)
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
    return network


def _compute_hidden_states(
    network: Network, tokens: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return states with shape ``[direction, step, window, unit]``, saving activations to ``cache`` if given."""
    (steps, n_windows), units = tokens.shape, network.recurrent.shape[-1]
    embeddings = network.inputs.reshape(3, 2 * _VOCAB_SIZE, units)
    embedding_idx = np.stack([tokens, tokens[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp
    )
    states = np.empty((2, steps, n_windows, units), embeddings.dtype)
    state = np.zeros((2, n_windows, units), embeddings.dtype)
    for step in range(steps):
        gates = embeddings.take(embedding_idx[step], axis=1)
        state_proj = state @ network.recurrent
        # (1 + tanh x) / 2 equals sigmoid(2x) and is several times faster in NumPy.
        sigmoid_gates = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoid_gates += state_proj[:_CANDIDATE]
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate += gates[_RESET] * state_proj[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        if cache is not None:
            cache.append((state, gates, state_proj[_CANDIDATE]))
        delta = candidate - state
        delta *= gates[_UPDATE]
        state = np.add(delta, state, out=delta)
        states[0, step], states[1, -1 - step] = state
    return states


def _softmax(network: Network, states: np.ndarray) -> np.ndarray:
    _, steps, n_windows, units = states.shape
    forward, backward = network.output @ states.reshape(2, -1, units).swapaxes(1, 2)
    logits = forward + backward
    logits -= logits.max(axis=0)
    probs = np.exp(logits, out=logits)
    probs /= probs.sum(axis=0)
    return probs.reshape(-1, steps, n_windows)
