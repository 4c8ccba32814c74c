"""An array-backed Aho-Corasick automaton that matches all windows of many symbol sequences.

A trie of overlapping windows has ``window`` nodes per symbol, nearly all on non-branching paths.
States are therefore implicit, identified by their depth and by the position where their symbols
first end in the sequences. The default transition goes to the next position, and the default
failure link goes to the same position at one less depth. Only the exceptions are stored, at most
one of each per position, which takes about 35 bytes per symbol regardless of window length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from crewledger.llm.words import lengths_to_offsets, concat_ranges

NO_SYMBOL = -1
_LANE_SYMBOLS = 64


class Matches(NamedTuple):
    """Window matches, as start positions, exclusive end positions and state IDs."""

    firsts: np.ndarray
    ends: np.ndarray
    states: np.ndarray


class Automaton:
    """Matches ``window`` consecutive symbols of a sequence, or the whole sequence if shorter."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, window: int):
        self.window = window
        self.alphabet = int(symbols.max(initial=0)) + 1
        self.symbols = np.insert(symbols.astype(np.int32), offsets, NO_SYMBOL)
        size = len(self.symbols)
        lengths = np.diff(offsets)
        depth_dtype = np.min_scalar_type(window + 1)
        # Per position: the minimum state depth, that state's failure link, and the shortest window.
        self.least_depth = np.zeros(size, depth_dtype)
        self.link = np.zeros(size, np.int32)
        self.shortest = np.full(size, window + 1, depth_dtype)

        max_depths = (
            concat_ranges(np.zeros_like(lengths), lengths + 1)
            .clip(max=window)
            .astype(depth_dtype)
        )
        last_positions = lengths_to_offsets(lengths + 1)[1:] - 1
        first_end = np.zeros(size, np.int32)
        branches = []
        windows = []
        for depth in range(1, window + 1):
            positions = np.flatnonzero(max_depths >= depth).astype(np.int32)
            first_end = self._add_level(depth, positions, first_end, branches)
            ends = positions if depth == window else last_positions[lengths == depth]
            is_window = np.zeros(size, bool)
            is_window[first_end[ends]] = True
            self.shortest[is_window[first_end] & (self.shortest > depth)] = depth
            sequence_ids = last_positions.searchsorted(ends).astype(np.int32)
            windows.append((self._name(depth, first_end[ends]), sequence_ids))
        self.branch_keys, self.branch_ends = _build_sorted_table(branches)
        self.window_states, self.window_sequences = _build_sorted_table(windows)

    def matches(self, symbols: np.ndarray) -> Matches:
        """Find all matches in a single pass over the symbols. No match spans a ``NO_SYMBOL``."""
        depths, ends = self._states(symbols)
        positions = np.arange(len(symbols))
        results = [np.empty((3, 0), np.int64)]
        while len(candidates := np.flatnonzero(self.shortest[ends] <= depths)):
            positions = positions[candidates]
            depths = depths[candidates]
            ends = ends[candidates]
            states = self._name(depths, ends)
            is_window = (
                self.window_states[self.window_states.searchsorted(states)] == states
            )
            results.append(
                np.stack([positions + 1 - depths, positions + 1, states])[:, is_window]
            )
            depths, ends = self._fail(depths, ends)
        return Matches(*np.hstack(results))

    def sequences_of(self, states: np.ndarray) -> np.ndarray:
        """Return the distinct indices of the sequences that contain these states' windows."""
        states = np.unique(states)
        starts, ends = (
            self.window_states.searchsorted(states, side) for side in ("left", "right")
        )
        return np.unique(self.window_sequences[concat_ranges(starts, ends - starts)])

    def _add_level(
        self,
        depth: int,
        positions: np.ndarray,
        prev_first_end: np.ndarray,
        branches: list,
    ) -> np.ndarray:
        """Record the non-default transitions and failure links for one trie level.

        Returns, for each position, where the ``depth`` symbols ending there first end.
        """
        keys = (
            self._name(depth - 1, prev_first_end[positions - 1]) * self.alphabet
            + self.symbols[positions]
        )
        positions = positions[np.argsort(keys, kind="stable")]
        keys.sort()
        is_first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        is_branch = is_first & (prev_first_end[positions - 1] != positions - 1)
        branches.append((keys[is_branch], positions[is_branch]))
        ends = positions[is_first]
        new_ends = ends[prev_first_end[ends] != ends]
        self.least_depth[new_ends], self.link[new_ends] = (
            depth,
            prev_first_end[new_ends],
        )
        first_end = np.zeros_like(prev_first_end)
        first_end[positions] = ends[np.cumsum(is_first, dtype=np.int32) - 1]
        return first_end

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the depth and end position of the state reached after each symbol.

        A state depends only on the last ``window`` symbols, so the input is split into overlapping
        lanes that all advance together in vectorized steps.
        """
        overlap = self.window - 1
        n_lanes = -(-len(symbols) // _LANE_SYMBOLS)
        padded = np.full(overlap + n_lanes * _LANE_SYMBOLS, NO_SYMBOL)
        padded[overlap : overlap + len(symbols)] = symbols
        states = np.zeros((overlap + _LANE_SYMBOLS + 1, 2, n_lanes), np.int32)
        for step in range(overlap + _LANE_SYMBOLS):
            step_symbols = padded[step::_LANE_SYMBOLS][:n_lanes]
            lanes = np.flatnonzero(step_symbols != NO_SYMBOL)
            depths, ends = states[step][:, lanes]
            while len(lanes):
                next_ends = self._follow(depths, ends, step_symbols[lanes])
                advanced = next_ends > 0
                states[step + 1][:, lanes[advanced]] = (
                    depths[advanced] + 1,
                    next_ends[advanced],
                )
                failed = np.flatnonzero(~advanced & (depths > 0))
                lanes, (depths, ends) = lanes[failed], self._fail(
                    depths[failed], ends[failed]
                )
        return (
            states[overlap + 1 :].transpose(1, 2, 0).reshape(2, -1)[:, : len(symbols)]
        )

    def _follow(
        self, depths: np.ndarray, ends: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the end position of each next state, or 0 where there is no transition."""
        keys = self._name(depths, ends) * self.alphabet + symbols
        indices = self.branch_keys.searchsorted(keys)
        branch_ends = np.where(
            self.branch_keys[indices] == keys, self.branch_ends[indices], 0
        )
        is_default_transition = (depths < self.window) & (
            self.symbols[ends + 1] == symbols
        )
        return np.where(is_default_transition, ends + 1, branch_ends)

    def _fail(
        self, depths: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return depths - 1, np.where(
            depths == self.least_depth[ends], self.link[ends], ends
        )

    def _name(self, depths: np.ndarray | int, ends: np.ndarray) -> np.ndarray:
        return ends.astype(np.int64) * (self.window + 1) + depths


def _build_sorted_table(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ``parts`` into one lookup table sorted by key, clearing the input list.

    A maximum sentinel key at the end keeps ``searchsorted`` results in bounds.
    """
    keys, values = map(
        np.concatenate, zip(*parts, (np.int64([2**63 - 1]), np.int32([0])))
    )
    parts.clear()
    values = values[np.argsort(keys)]
    keys.sort()
    return keys, values
