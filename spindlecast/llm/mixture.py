"""Deficit round-robin scheduling of token queues, with random access to any window.

Each queue is visited once per window. It is credited its share of the capacity left by earlier
queues, emits a whole number of tokens, and carries the fractional credit to the next window as its
deficit. The last queue fills the rest of the window, so no padding is needed.

Credit is cumulative, so a queue's emitted token count and deficit can be computed from the position
alone. Deficits therefore carry across partitions without a sequential pass.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import accumulate


class MixtureSchedule:
    """A schedule that interleaves queues of ``totals`` tokens into windows of ``window`` tokens.

    Queues are mixed in proportion to their positive ``weights``. When a queue is exhausted, a new
    phase begins in which the remaining queues share the windows.
    """

    def __init__(self, totals: Sequence[int], weights: Sequence[float], window: int):
        self.window = window
        self._phases: list[_Phase] = []
        weights, sent = [Fraction(weight) for weight in weights], [0] * len(totals)
        while any(remaining := [total - n_sent for total, n_sent in zip(totals, sent)]):
            scale = min(n / weight for n, weight in zip(remaining, weights) if n)
            quotas = [
                min(n, round(scale * weight)) for n, weight in zip(remaining, weights)
            ]
            self._phases.append(_Phase(sent, quotas))
            sent = [n_sent + quota for n_sent, quota in zip(sent, quotas)]

    def place(
        self, queue: int, start: int, stop: int
    ) -> Iterator[tuple[int, int, int]]:
        """Split a queue's token range into pieces, yielding (start, length, output position)."""
        while start < stop:
            phase = self._phases[
                bisect_right(self._phases, start, key=lambda p: p.sent[queue]) - 1
            ]
            token_index = start - phase.sent[queue]
            due_position = phase.due(queue, token_index)
            window_start = due_position - (phase.position + due_position) % self.window
            window_start, window_end = max(window_start, 0), min(
                window_start + self.window, phase.length
            )
            capacity_before, sent_before = phase.served(queue, window_start)
            capacity_after, sent_after = phase.served(queue, window_end)
            slot_start = window_end - (capacity_after - capacity_before)
            length = min(stop - start, sent_after - token_index)
            yield start, length, phase.position + slot_start + token_index - sent_before
            start += length


class _Phase:
    """A range of the output in which each queue emits its token quota at a constant rate."""

    def __init__(self, sent: Sequence[int], quotas: Sequence[int]):
        self.sent = sent
        self.position = sum(sent)
        self.length = sum(quotas)
        suffix_sums = reversed(list(accumulate(reversed(quotas))))
        self._shares = list(zip(quotas, suffix_sums))

    def served(self, queue: int, capacity: int) -> tuple[int, int]:
        """Return a queue's (offered, sent) counts over the phase's first ``capacity`` tokens."""
        for quota, suffix_sum in self._shares[:queue]:
            capacity -= capacity * quota // suffix_sum
        quota, suffix_sum = self._shares[queue]
        return capacity, capacity * quota // suffix_sum

    def due(self, queue: int, token_index: int) -> int:
        """Return the position in the phase at which a queue has enough credit to emit a token."""
        quota, suffix_sum = self._shares[queue]
        position = ((token_index + 1) * suffix_sum - 1) // quota
        for quota, suffix_sum in reversed(self._shares[:queue]):
            position = position * suffix_sum // (suffix_sum - quota)
        return position
