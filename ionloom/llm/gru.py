"""A gated recurrent network over symbols, with a class-factored softmax, for use inside tasks.

Arrays hold one column per token, so that each gate is a contiguous block of rows. The columns of a
window are ordered by time step, and within a step by lane.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ionloom.llm.arrays import lengths_to_offsets, chunk_ranges, concat_ranges

END_SYMBOL = 0
_SCORING_WINDOW = 4096


@dataclass(frozen=True)
class NetworkShape:
    """Symbol s is member s % `class_size` of class s // `class_size`."""

    classes: int = 32
    class_size: int = 32
    embedding: int = 12
    hidden: int = 16

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def parts(self) -> dict[str, tuple[int, ...]]:
        """The weights. An extra last column is a bias, which meets a row of ones."""
        return {
            "embeddings": (self.embedding, self.symbols),
            "input": (3 * self.hidden, self.embedding + 1),
            "recurrent": (3 * self.hidden, self.hidden),
            "to_class": (self.classes, self.hidden + 1),
            "to_member": (self.classes, self.class_size, self.hidden + 1),
        }


class Network:
    """All weights lie in the flat vector `weights`, which is what tasks exchange and average."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray | None = None) -> None:
        borders = lengths_to_offsets([np.prod(size) for size in shape.parts.values()])
        self.shape = shape
        self.weights = (
            np.zeros(borders[-1], np.float32)
            if weights is None
            else weights.astype(np.float32)
        )
        pieces = zip(shape.parts.items(), pairwise(borders))
        self.part = {
            name: self.weights[first:end].reshape(size)
            for (name, size), (first, end) in pieces
        }

    @classmethod
    def unigram(
        cls, shape: NetworkShape, frequencies: np.ndarray, seed: int
    ) -> Network:
        """A random network whose output starts as the given frequencies of the symbols."""
        network = cls(shape)
        random = np.random.default_rng(seed)
        for name, spread in (
            ("embeddings", 0.3),
            ("input", shape.embedding**-0.5),
            ("recurrent", 0.1),
        ):
            network.part[name][:] = random.normal(0, spread, shape.parts[name])
        shares = (frequencies / frequencies.sum()).reshape(
            shape.classes, shape.class_size
        ) + 1e-12
        network.part["to_class"][:, -1] = np.log(shares.sum(axis=1))
        network.part["to_member"][:, :, -1] = np.log(
            shares / shares.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The natural log probability of each document, whose symbols close with `END`.

        Each document has a lane, the longest first, and its state is carried from window to window.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        widths = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        previous = np.roll(symbols, 1)
        totals = np.zeros(len(lengths))
        state = np.zeros((self.shape.hidden, len(lengths)), np.float32)
        for first, end in chunk_ranges(widths, _SCORING_WINDOW):
            own = widths[first:end]
            lane = concat_ranges(np.zeros_like(own), own)
            at = starts[lane] + np.repeat(np.arange(first, end), own)
            states, state = self._recur(
                self._embed(previous[at]), lengths_to_offsets(own), state
            )
            totals[order[: own[0]]] += np.bincount(
                lane, self._predict(states, symbols[at])
            )
        return totals

    def gradient(
        self, previous: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the mean log loss over a window of (steps, lanes), and the state at its end.

        Backpropagation stops at the window's start. A lane's state is cleared where a document begins.
        """
        hidden, (steps, lanes) = self.shape.hidden, previous.shape
        slopes, tape = Network(self.shape), []
        continues = (previous != END_SYMBOL).astype(np.float32)
        inputs = self._embed(previous.ravel())
        states, state = self._recur(
            inputs, np.arange(steps + 1) * lanes, state, continues, tape
        )
        from_output = self._backpropagate_output(states, targets.ravel(), slopes)

        at_gates = np.empty((3 * hidden, steps * lanes), np.float32)
        later = 0
        for step in reversed(range(steps)):
            before, gates, recalled, proposal = tape[step]
            keep, reset = gates[:hidden], gates[hidden:]
            at_state = from_output[:, step * lanes : (step + 1) * lanes] + later
            at_proposal = at_state * (1 - keep) * (1 - proposal * proposal)
            slope = np.concatenate(
                [at_state * (before - proposal), at_proposal * recalled, at_proposal]
            )
            slope[: 2 * hidden] *= gates * (1 - gates)
            at_gates[:, step * lanes : (step + 1) * lanes] = slope
            slope[2 * hidden :] *= reset
            slopes.part["recurrent"] += slope @ before.T
            later = (at_state * keep + self.part["recurrent"].T @ slope) * continues[
                step
            ]

        slopes.part["input"][:] = at_gates @ inputs.T
        seen = previous.ravel().astype(np.intp)
        for row, slope in zip(
            slopes.part["embeddings"], self.part["input"].T[:-1] @ at_gates
        ):
            row[:] = np.bincount(seen, slope, self.shape.symbols)
        return slopes.weights / previous.size, state

    def _embed(self, symbols: np.ndarray) -> np.ndarray:
        return np.vstack(
            [self.part["embeddings"], np.ones(self.shape.symbols, np.float32)]
        ).take(symbols, axis=1)

    def _recur(
        self,
        inputs: np.ndarray,
        steps: np.ndarray,
        state: np.ndarray,
        continues: np.ndarray | None = None,
        tape: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """The state after every token, above a row of ones, and the last state of each lane."""
        hidden = self.shape.hidden
        recurrent = self.part["recurrent"]
        drive = self.part["input"] @ inputs
        states = np.ones((hidden + 1, inputs.shape[1]), np.float32)
        for step, (first, end) in enumerate(pairwise(steps.tolist())):
            before = (
                state[:, : end - first]
                if continues is None
                else state * continues[step]
            )
            echo = recurrent @ before
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (drive[: 2 * hidden, first:end] + echo[: 2 * hidden])
            )
            proposal = np.tanh(
                drive[2 * hidden :, first:end] + gates[hidden:] * echo[2 * hidden :]
            )
            states[:hidden, first:end] = state = proposal + gates[:hidden] * (
                before - proposal
            )
            if tape is not None:
                tape.append((before, gates, echo[2 * hidden :], proposal))
        return states, state

    def _logits(
        self, states: np.ndarray, classes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """The logits of the classes and, with columns in `order` of class, of the members of each token's class."""
        order = np.argsort(classes, kind="stable")
        by_class = states.take(order, axis=1)
        borders = lengths_to_offsets(np.bincount(classes)).tolist()
        groups = [
            (number, slice(*span))
            for number, span in enumerate(pairwise(borders))
            if span[0] < span[1]
        ]
        members = np.hstack(
            [
                self.part["to_member"][number] @ by_class[:, own]
                for number, own in groups
            ]
        )
        return (
            self.part["to_class"] @ states,
            members,
            order,
            [(*group, by_class[:, group[1]]) for group in groups],
        )

    def _predict(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        classes, members = np.divmod(targets, self.shape.class_size)
        class_logits, member_logits, order, _ = self._logits(states, classes)
        log_probabilities = _log_softmax_at(class_logits, classes)
        log_probabilities[order] += _log_softmax_at(member_logits, members[order])
        return log_probabilities

    def _backpropagate_output(
        self, states: np.ndarray, targets: np.ndarray, slopes: Network
    ) -> np.ndarray:
        classes, members = np.divmod(targets, self.shape.class_size)
        class_logits, member_logits, order, groups = self._logits(states, classes)
        class_error = _softmax_gradient(class_logits, classes)
        member_error = _softmax_gradient(member_logits, members[order])
        slopes.part["to_class"][:] = class_error @ states.T
        from_members = np.empty_like(states)
        for number, own, own_states in groups:
            slopes.part["to_member"][number] = member_error[:, own] @ own_states.T
            from_members[:, own] = (
                self.part["to_member"][number].T @ member_error[:, own]
            )
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return (
            self.part["to_class"].T @ class_error + from_members.take(place, axis=1)
        )[:-1]


class Trainer:
    """Truncated backpropagation through time with Adam steps and clipped gradients."""

    def __init__(self, network: Network, learning_rate: float, truncation: int) -> None:
        self._network = network
        self._rate = learning_rate
        self._truncation = truncation
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Pass once over concatenated documents, cut into lanes. A short stream gets fewer lanes, not fewer updates."""
        lanes = int(np.clip(len(symbols) // (200 * self._truncation), 1, 256))
        steps = -(-len(symbols) // lanes)
        previous, targets = (
            np.resize(stream, (lanes, steps)).T.copy()
            for stream in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self._network.shape.hidden, lanes), np.float32)
        for first in range(0, steps, self._truncation):
            window = slice(first, first + self._truncation)
            gradient, state = self._network.gradient(
                previous[window], targets[window], state
            )
            self._step(gradient / max(float(np.linalg.norm(gradient)), 1.0))

    def _step(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The tiny constants keep the moments of unused weights from decaying into slow subnormal numbers.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (np.square(np.abs(gradient) + 1e-12) - self._square)
        rate = self._rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        self._network.weights -= rate * self._mean / (np.sqrt(self._square) + 1e-6)


def _log_softmax_at(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    return logits[chosen, np.arange(len(chosen))] - np.log(np.exp(logits).sum(axis=0))


def _softmax_gradient(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    error = np.exp(logits, out=logits)
    error *= 1 / error.sum(axis=0)
    error[chosen, np.arange(len(chosen))] -= 1
    return error
