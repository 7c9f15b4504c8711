"""Deficit round-robin scheduling (Shreedhar and Varghese, 1996) of token queues, with random access to any round.

In each round, a queue is credited its quantum (its share of one window) and sends as many whole tokens as
its credit covers. The remainder carries over as its deficit. After any number of rounds, the tokens sent are
the integer part of the cumulative credit and the deficit is the fractional part, so a task can start where
another task's rounds end without waiting for it. An exhausted queue's quantum is redistributed to the others.
"""

import numpy as np

from tapetalk.llm.kernels.arrays import concat_ranges

TURNS_AT_ONCE = 1 << 20


class WeightedRoundRobin:
    """Schedules queues with token counts ``tokens`` and positive ``weights``, at ``window_size`` tokens per round."""

    def __init__(self, tokens: np.ndarray, weights: np.ndarray, window_size: int):
        self.tokens = tokens
        self.weights = weights / weights.sum()
        self.window = window_size
        # Credit is weight times a virtual clock, which speeds up whenever a queue is exhausted.
        self._clocks = np.concatenate([[0.0], np.unique(tokens / self.weights)[:-1]])
        is_active = tokens / self.weights > self._clocks[:, None]
        self._active_weights = (self.weights * is_active).sum(axis=1)
        self._credits = np.concatenate(
            [[0.0], np.cumsum(np.diff(self._clocks) * self._active_weights[:-1])]
        )
        self.rounds = -(-int(tokens.sum()) // window_size)

    def sent(
        self, rounds: np.ndarray, queues: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the cumulative token count sent by each queue after the given number of ``rounds``."""
        credit = rounds * float(self.window)
        phase = np.searchsorted(self._credits, credit, "right") - 1
        clock = (
            self._clocks[phase]
            + (credit - self._credits[phase]) / self._active_weights[phase]
        )
        clock = np.minimum(clock, np.append(self._clocks[1:], np.inf)[phase])
        tokens_sent = np.minimum(
            clock * self.weights[queues], self.tokens[queues]
        ).astype(np.int64)
        return np.where(rounds >= self.rounds, self.tokens[queues], tokens_sent)

    def pieces(
        self, queues: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split the documents at the given queue ``offsets`` into segments at turn and window boundaries.

        Return each segment's document index, offset within the document, length and position in the packed stream.
        """
        doc, rounds = self._turns(queues, offsets, sizes)
        queue = queues[doc]
        sent_before = self.sent(rounds, queue)
        start = np.maximum(sent_before, offsets[doc])
        length = (
            np.minimum(self.sent(rounds + 1, queue), (offsets + sizes)[doc]) - start
        )
        position = self._turn_starts(rounds, queue) + start - sent_before
        doc, start, length, position = (
            column[length > 0] for column in (doc, start, length, position)
        )

        # Merge turns of the same document that are contiguous in the packed stream.
        is_run_start = np.append(
            True, (doc[1:] != doc[:-1]) | (position[1:] != (position + length)[:-1])
        )
        length = np.add.reduceat(length, np.flatnonzero(is_run_start))
        doc, start, position = (
            doc[is_run_start],
            start[is_run_start],
            position[is_run_start],
        )
        num_windows = (
            (position + length - 1) // self.window - position // self.window + 1
        )
        turn = np.repeat(np.arange(len(doc)), num_windows)
        window_start = concat_ranges(position // self.window, num_windows)
        window_start *= self.window
        seg_start = np.maximum(window_start, position[turn])
        seg_end = np.minimum(window_start + self.window, (position + length)[turn])
        return (
            doc[turn],
            (start - offsets[doc] - position)[turn] + seg_start,
            seg_end - seg_start,
            seg_start,
        )

    def _turns(
        self, queues: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each document index with the rounds in which it may send tokens, at most one round per token."""
        first_round = self._round_of(queues, offsets)
        spans = self._round_of(queues, offsets + sizes - 1) - first_round + 1
        counts = np.minimum(spans, sizes)
        doc = np.repeat(np.arange(len(sizes)), counts)
        rounds = concat_ranges(first_round, counts)
        # A queue with a quantum below one token skips rounds, so look up the round of each token instead.
        is_sparse = (spans > sizes)[doc]
        rounds[is_sparse] = self._round_of(
            queues[doc[is_sparse]],
            rounds[is_sparse] + (offsets - first_round)[doc[is_sparse]],
        )
        is_run_start = np.append(
            True, (doc[1:] != doc[:-1]) | (rounds[1:] != rounds[:-1])
        )
        return doc[is_run_start], rounds[is_run_start]

    def _round_of(self, queues: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Binary search for the zero-based rounds in which the tokens at ``offsets`` are sent."""
        rounds = np.zeros(len(offsets), np.int64)
        for bit in reversed(range(self.rounds.bit_length())):
            rounds += (1 << bit) * (self.sent(rounds + (1 << bit), queues) <= offsets)
        return rounds

    def _turn_starts(self, rounds: np.ndarray, queues: np.ndarray) -> np.ndarray:
        unique_rounds, inverse = np.unique(rounds, return_inverse=True)
        starts = np.empty(len(rounds), np.int64)
        batch_size = max(TURNS_AT_ONCE // len(self.tokens), 1)
        for i in range(0, len(unique_rounds), batch_size):
            batch = unique_rounds[i : i + batch_size, None]
            in_batch = (i <= inverse) & (inverse < i + batch_size)
            sent_before = self.sent(batch)
            turn_sizes = self.sent(batch + 1) - sent_before
            turn_offsets = (
                sent_before.sum(axis=1, keepdims=True)
                + turn_sizes.cumsum(axis=1)
                - turn_sizes
            )
            starts[in_batch] = turn_offsets[inverse[in_batch] - i, queues[in_batch]]
        return starts
