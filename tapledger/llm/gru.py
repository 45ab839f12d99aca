"""The arithmetic of a small gated recurrent language model, as a task runs it on its share of a corpus.

The network is a GRU (Cho et al., 2014) over a fixed set of symbols. Its output is class-factored (Goodman, 2001):
one softmax picks the class ``symbol // members`` and a second one the member of that class.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tapledger.llm.tasks import lengths_to_offsets

# The last symbol of every document, and the input that its first one is predicted from.
END = 0

_SCORING_LANES = 256
_SCORING_WINDOW_TOKENS = 4096


@dataclass(frozen=True)
class LayerSizes:
    """The sizes of a network with ``classes * members`` symbols."""

    classes: int = 20
    members: int = 20
    hidden: int = 16

    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the network's matrices, in the order in which they lie in its weight vector."""
        classes = self.classes
        members = self.members
        hidden = self.hidden
        gates = [(3, classes * members, hidden), (3, hidden, hidden)]
        return [*gates, (classes, hidden + 1), (classes, members, hidden + 1)]


class Network:
    """Matrices that are views of one flat vector of ``weights``. The last column of an output matrix is its bias."""

    def __init__(self, layers: LayerSizes, weights: np.ndarray):
        # An unpickled array has its own copy of its type, for which ``np.add.at`` takes a path 30 times as slow.
        self.layers = layers
        self.weights = weights.view(weights.dtype.type)
        parts = np.split(
            self.weights,
            np.cumsum([math.prod(shape) for shape in layers.shapes()])[:-1],
        )
        self.from_symbol, self.from_state, self.to_class, self.to_member = map(
            np.reshape, parts, layers.shapes()
        )

    @classmethod
    def unigram(cls, layers: LayerSizes, masses: np.ndarray) -> "Network":
        """An untrained network that predicts each symbol in proportion to its mass, whatever came before."""
        network = cls(
            layers, np.zeros(sum(map(math.prod, layers.shapes())), np.float32)
        )
        random = np.random.default_rng(0)
        network.from_symbol[2] = random.normal(0, 0.3, network.from_symbol[2].shape)
        network.from_state[:] = random.normal(0, 0.05, network.from_state.shape)
        # The units start out with memories from one token to some dozens.
        network.from_symbol[0] = np.linspace(-1, 2, layers.hidden)
        by_class = masses.reshape(layers.classes, layers.members)
        network.to_class[:, -1] = np.log(by_class.sum(axis=1) / masses.sum())
        network.to_member[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log-probability of each of the documents that lie end to end in ``symbols``.

        Documents of similar length run side by side, window by window, and carry their state to their very end.
        """
        starts = lengths_to_offsets(lengths)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for first in range(0, len(lengths), _SCORING_LANES):
            docs = longest_first[first : first + _SCORING_LANES]
            done = 0
            state = np.zeros((len(docs), self.layers.hidden), self.weights.dtype)
            while len(docs):
                steps = np.arange(
                    done,
                    min(done + _SCORING_WINDOW_TOKENS // len(docs), lengths[docs[0]]),
                )[:, None]
                places = starts[docs] + np.minimum(steps, lengths[docs] - 1)
                # What precedes a document is the end of another one, or of the last one for the first.
                states, _ = self._run(symbols[places - 1], state)
                log_p, _ = self._predict(states, symbols[places])
                totals[docs] += np.sum(
                    log_p, axis=0, where=steps < lengths[docs], dtype=np.float64
                )
                done += len(steps)
                docs = docs[lengths[docs] > done]
                state = states[-1, : len(docs)]
        return totals

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        shares: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one window of (step, lane) symbols, whose losses count by their ``shares``.

        Returns the gradient, which is truncated at the window's start, and the state for the next window.
        """
        slope = Network(self.layers, np.zeros_like(self.weights))
        states, trace = self._run(inputs, state)
        _, d_states = self._predict(states, targets, shares, slope)
        d_inputs = np.empty((3, *states.shape), states.dtype)
        backwards = self.from_state.transpose(0, 2, 1).copy()
        d_state = 0
        for step, (before, gates, recalled) in reversed(list(enumerate(trace))):
            (keep, reset, new), d_gates = gates, np.empty_like(gates)
            d_state = d_state + d_states[step]
            d_kept = d_state * keep
            np.multiply(d_state - d_kept, 1 - new * new, out=d_gates[2])
            d_recalled = d_gates[2] * reset
            np.multiply(d_kept, before - new, out=d_gates[0])
            np.multiply(d_recalled, recalled, out=d_gates[1])
            d_gates[:2] *= 2 - 2 * gates[:2]
            d_inputs[:, step] = d_gates
            d_gates[2] = d_recalled
            slope.from_state += before.T @ d_gates
            d_state = d_kept + (d_gates @ backwards).sum(axis=0)
            d_state[inputs[step] == END] = 0
        cells = (
            inputs.reshape(-1, 1).astype(np.intp) * self.layers.hidden
            + np.arange(self.layers.hidden)
        ).ravel()
        for gate in range(3):
            np.add.at(slope.from_symbol[gate].ravel(), cells, d_inputs[gate].ravel())
        return slope.weights, states[-1]

    def _run(
        self, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """The state after each step, and what backpropagation needs. The end of a document clears the state."""
        states = np.empty((len(inputs), *state.shape), state.dtype)
        trace = []
        for step, (symbols, has_end) in enumerate(
            zip(inputs, (inputs == END).any(axis=1))
        ):
            if has_end:
                state = state.copy()
                state[symbols == END] = 0
            gates = self.from_symbol.take(symbols, axis=1)
            recalled = state @ self.from_state
            (keep, reset, new), switches = gates, gates[:2]
            # (tanh(x) + 1) / 2 is the logistic function of 2x, and the faster way to compute it.
            switches += recalled[:2]
            np.tanh(switches, out=switches)
            switches += 1
            switches *= 0.5
            new += reset * recalled[2]
            np.tanh(new, out=new)
            trace.append((state, gates, recalled[2]))
            state = np.add(new, keep * (state - new), out=states[step])
        return states, trace

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        shares: np.ndarray | None = None,
        slope: "Network | None" = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The log-probabilities of ``targets``. Given a ``slope`` to fill, also the gradient of the states."""
        order = np.argsort(targets.ravel(), kind="stable")
        columns = np.arange(len(order))
        restore = np.empty_like(order)
        restore[order] = columns
        classes, members = np.divmod(targets.ravel()[order], self.layers.members)
        runs = [
            slice(*run)
            for run in pairwise(
                np.searchsorted(classes, np.arange(self.layers.classes + 1))
            )
        ]
        features = np.ones((len(order), self.layers.hidden + 1), states.dtype)
        features[:, :-1] = states.reshape(len(order), -1).take(order, axis=0)

        class_scores = self.to_class @ features.T
        member_scores = np.empty((self.layers.members, len(order)), states.dtype)
        for matrix, run in zip(self.to_member, runs):
            np.matmul(matrix, features[run].T, out=member_scores[:, run])
        log_p = 0
        for scores, wanted in ((class_scores, classes), (member_scores, members)):
            log_p = log_p + scores[wanted, columns]
            # States lie between -1 and 1, so the scores are far from overflowing.
            sums = np.exp(scores, out=scores).sum(axis=0)
            log_p -= np.log(sums)
            if slope:
                scores *= shares.ravel()[order] / sums
                scores[wanted, columns] -= shares.ravel()[order]
        log_p = log_p[restore].reshape(targets.shape)
        if not slope:
            return log_p, None

        slope.to_class[:] = class_scores @ features
        d_states = class_scores.T @ self.to_class[:, :-1]
        for matrix, d_matrix, run in zip(self.to_member, slope.to_member, runs):
            np.matmul(member_scores[:, run], features[run], out=d_matrix)
            d_states[run] += member_scores[:, run].T @ matrix[:, :-1]
        return log_p, d_states.take(restore, axis=0).reshape(states.shape)


class Trainer:
    """Adam (Kingma and Ba, 2015) with truncated backpropagation through time. It changes ``network`` in place."""

    def __init__(self, network: Network, learning_rate: float, window: int, lanes: int):
        self.network = network
        self.learning_rate = learning_rate
        self.window = window
        self.lanes = lanes
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Learn once from every symbol of whole documents, which are cut into lanes that advance side by side."""
        lane_length = math.ceil(len(symbols) / self.lanes)
        state = np.zeros((self.lanes, self.network.layers.hidden), np.float32)
        for start in range(0, lane_length, self.window):
            steps = np.arange(start, min(start + self.window, lane_length))
            places = steps[:, None] + np.arange(self.lanes) * lane_length
            shares = ((places < len(symbols)) / places.size).astype(np.float32)
            places = np.minimum(places, len(symbols) - 1)
            gradient, state = self.network.gradient(
                symbols[places - 1], symbols[places], shares, state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rate = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self._updates)
            / (1 - 0.9**self._updates)
        )
        self.network.weights -= rate * self._mean / (np.sqrt(self._square) + 1e-6)
