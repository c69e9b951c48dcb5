"""A bidirectional GRU with attention pooling that gives one logit per window, in numpy.

Arrays have the windows of a batch on their last axis and both directions on one axis of two, so
each step is a few operations on long contiguous rows.
"""

from dataclasses import dataclass

import numpy as np

type Weights = dict[str, np.ndarray]


def init_weights(inputs: int, hidden: int, random: np.random.Generator) -> Weights:
    """Random weights. The rows of a gate matrix are those of the reset, update and new state."""
    weights = {
        "input": random.normal(0, inputs**-0.5, (2, 3 * hidden, inputs)),
        "recurrent": random.normal(0, 0.5 * hidden**-0.5, (2, 3 * hidden, hidden)),
        "gate_bias": np.zeros((2, 3 * hidden, 1)),
        "query": random.normal(0, hidden**-0.5, 2 * hidden),
        "bias": np.full(1, -2.0),
    }
    # Attention starts out on the states that speak for the label.
    weights["output"] = weights["query"].copy()
    return {name: value.astype(np.float32) for name, value in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class ForwardPass:
    """The ``logits`` of a batch, and what `gradients` needs to go back through it."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def forward(
    weights: Weights, inputs: np.ndarray, present: np.ndarray, *, training: bool = False
) -> ForwardPass:
    """Run windows, given as ``inputs`` (position, window, feature), through the network.

    ``present`` (position, window) is false for padding, which gets no attention.
    """
    length, windows, _ = inputs.shape
    hidden = weights["recurrent"].shape[2]
    state = np.zeros((2, hidden, windows), inputs.dtype)
    states = np.empty((length, 2 * hidden, windows), inputs.dtype)
    steps = []
    for ahead, back in zip(range(length), reversed(range(length))):
        fed = weights["input"] @ inputs[[ahead, back]].mT
        fed += weights["gate_bias"]
        carried = weights["recurrent"] @ state
        gates = sigmoid(fed[:, : 2 * hidden] + carried[:, : 2 * hidden])
        reset = gates[:, :hidden]
        update = gates[:, hidden:]
        memory = carried[:, 2 * hidden :]
        new = np.tanh(fed[:, 2 * hidden :] + reset * memory)
        if training:
            steps.append((state, reset, update, memory, new))
        state = new + update * (state - new)
        states[ahead, :hidden], states[back, hidden:] = state

    salience = np.where(present, weights["query"] @ states, -1e9)
    attention = np.exp(salience - salience.max(axis=0))
    attention /= attention.sum(axis=0)
    votes = weights["output"] @ states
    logits = (attention * votes).sum(axis=0) + weights["bias"]
    return ForwardPass(logits, inputs, steps, states, attention, votes)


def compute_gradients(
    weights: Weights, run: ForwardPass, by_logit: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Back-propagate a loss's derivative by the logits to the weights and to the inputs."""
    length, windows, _ = run.inputs.shape
    hidden = weights["recurrent"].shape[2]
    by_vote = run.attention * by_logit
    by_salience = by_vote * (run.votes - run.logits + weights["bias"])
    by_states = weights["output"][:, None] * by_vote[:, None]
    by_states += weights["query"][:, None] * by_salience[:, None]
    by_step = np.stack([by_states[:, :hidden], by_states[::-1, hidden:]], axis=1)

    before, reset, update, memory, new = map(np.stack, zip(*run.steps))
    to_new = (1 - update) * (1 - new * new)
    to_gates = [
        to_new * memory * reset * (1 - reset),
        (before - new) * update * (1 - update),
    ]
    to_fed = np.stack([*to_gates, to_new], axis=2)
    by_carried = np.stack([*to_gates, to_new * reset], axis=2)
    by_later = 0
    for step in reversed(range(length)):
        by_step[step] += by_later
        by_carried[step] *= by_step[step][:, None]
        through_gates = weights["recurrent"].mT @ by_carried[step].reshape(
            2, -1, windows
        )
        by_later = by_step[step] * update[step] + through_gates

    by_carried = by_carried.reshape(length, 2, -1, windows)
    by_fed = (to_fed * by_step[:, :, None]).reshape(by_carried.shape)
    by_read = by_fed.mT @ weights["input"]
    by_weights = {
        "input": (by_fed @ np.stack([run.inputs, run.inputs[::-1]], axis=1)).sum(
            axis=0
        ),
        "recurrent": (by_carried @ before.mT).sum(axis=0),
        "gate_bias": by_fed.sum(axis=0).sum(axis=2, keepdims=True),
        "query": np.einsum("thw,tw->h", run.states, by_salience),
        "output": np.einsum("thw,tw->h", run.states, by_vote),
        "bias": by_logit.sum(keepdims=True),
    }
    return by_weights, by_read[:, 0] + by_read[::-1, 1]


class Adam:
    """The optimiser of Kingma and Ba (2015), updating weights in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights = weights
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self._steps = 0

    def step(self, by_weights: Weights, rate: float) -> None:
        """Move against the gradient, which is first clipped to a length of five."""
        self._steps += 1
        length = np.sqrt(
            sum(np.square(gradient).sum() for gradient in by_weights.values())
        )
        for name, gradient in by_weights.items():
            gradient = gradient / max(1, length / 5)
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient * gradient - self._squares[name])
            mean = self._means[name] / (1 - 0.9**self._steps)
            spread = np.sqrt(self._squares[name] / (1 - 0.99**self._steps))
            self._weights[name] -= rate * mean / (spread + 1e-4)
