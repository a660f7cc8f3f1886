"""Vectorized byte-pair encoding that applies merges to a batch of words in rank order.

All words are stored in one linked list of tokens. An inverted index maps each merge to the
positions where its token pair occurs. Each merge is applied to all of those positions in one step,
and only the adjacent pairs are reindexed.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from spindlecast.llm.arrays import find, from_binary, rank_in_run, to_binary

_NO_NEIGHBOUR = -1


def build_merge_table(ranks: Mapping[bytes, int]) -> dict[str, np.ndarray]:
    """Build lookup arrays mapping bytes to tokens and token pairs to their merged token."""
    merges = sorted(
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    return {
        "of_byte": byte_ids,
        "pairs": pairs.copy(),
        "merged": np.append(merged, _NO_NEIGHBOUR),
    }


def replay_merges(words: pa.Array, table: Mapping[str, np.ndarray]) -> pa.BinaryArray:
    """Encode each non-empty word as token ids, packed as little-endian unsigned 32-bit integers."""
    data, offsets = from_binary(words)
    state = _MergeState(table["of_byte"][data], offsets, table)
    state.run()
    remaining = np.flatnonzero(state.tokens[:-1] != _NO_NEIGHBOUR)
    return to_binary(
        state.tokens[remaining].astype("<u4"), np.searchsorted(remaining, offsets)
    )


class _MergeState:
    """Tokens indexed by position. A trailing sentinel at position -1 means "no neighbour"."""

    def __init__(
        self, tokens: np.ndarray, offsets: np.ndarray, table: Mapping[str, np.ndarray]
    ):
        self._table, self._bounds = table, offsets
        self.tokens = np.append(tokens, _NO_NEIGHBOUR)
        positions = np.arange(len(self.tokens))
        self._next = positions + 1
        self._previous = positions - 1
        self._next[offsets - 1] = self._previous[offsets] = _NO_NEIGHBOUR
        self._rank_at = np.full(len(positions), _NO_NEIGHBOUR)
        self._index: dict[int, list[np.ndarray]] = {}
        self._waiting: list[int] = []
        self._look_up(positions[:-1])

    def run(self) -> None:
        while self._waiting:
            rank = heapq.heappop(self._waiting)
            positions = np.concatenate(self._index.pop(rank))
            positions = np.sort(positions[self._rank_at[positions] == rank])
            if len(positions):
                self._merge(self._due(positions, rank), rank)

    def _ranks(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        return self._table["merged"][find(self._table["pairs"], left << 32 | right)]

    def _look_up(self, positions: np.ndarray) -> None:
        """Add the token pairs starting at ``positions`` to the inverted index."""
        ranks = self._ranks(self.tokens[positions], self.tokens[self._next[positions]])
        self._rank_at[positions] = ranks
        order = np.flatnonzero(ranks != _NO_NEIGHBOUR)
        order = order[np.argsort(ranks[order])]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=_NO_NEIGHBOUR)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._index:
                heapq.heappush(self._waiting, rank)
            self._index.setdefault(rank, []).append(positions[start:stop])

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Return the positions that sequential left-to-right BPE would merge consecutively."""
        is_repeat = (
            rank_in_run(np.searchsorted(self._bounds, positions, side="right")) > 0
        )
        if not is_repeat.any():
            return positions
        preceding = positions[np.roll(is_repeat, -1)]
        new_ranks = np.concatenate(
            [
                self._ranks(
                    np.append(self.tokens[self._previous[preceding]], rank), rank
                ),
                self._ranks(rank, self.tokens[self._next[self._next[preceding]]]),
            ]
        )
        if ((new_ranks != _NO_NEIGHBOUR) & (new_ranks < rank)).any():
            # Merging enables a lower-rank merge that takes priority, so defer all but the first
            # occurrence in each word.
            self._look_up(positions[is_repeat])
            return positions[~is_repeat]
        run_ids = np.cumsum(
            np.append(True, self._next[positions[:-1]] != positions[1:])
        )
        return positions[rank_in_run(run_ids) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        removed = self._next[positions]
        right = self._next[removed]
        self.tokens[positions] = rank
        self.tokens[removed] = self._rank_at[removed] = _NO_NEIGHBOUR
        self._next[positions], self._previous[right] = right, positions
        left = self._previous[positions]
        self._look_up(
            np.append(
                positions,
                left[(left != _NO_NEIGHBOUR) & (left != np.roll(positions, 1))],
            )
        )
