"""A prefix tree for the set similarity join of two bounded blocks of sets within a single task."""

from collections.abc import Iterator, Sequence

import numpy as np

from lendlake.llm.text import counts_to_offsets

_MEMBERSHIP_CELLS = 32 * 1024 * 1024


class SetTrie:
    """A path-compressed trie of sets, each represented as an ascending array of token ranks.

    A set's size may exceed its array length, because tokens known to occur in no other set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._order = np.array(
            sorted(range(len(sets)), key=lambda idx: sets[idx].astype(">u4").tobytes()),
            int,
        )
        self._sets = [sets[idx] for idx in self._order]
        self._sizes = sizes[self._order]
        self._lengths = np.array([len(tokens) for tokens in self._sets])

    def join(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (set index, probe indices, overlaps) for matches with Jaccard similarity >= ``threshold_pct``."""
        n_ranks = 1 + max(tokens[-1] for tokens in (*self._sets, *probes))
        batch_size = max(_MEMBERSHIP_CELLS // n_ranks, 1)
        for offset in range(0, len(probes), batch_size):
            batch = slice(offset, offset + batch_size)
            for set_idx, matches, overlaps in self._traverse(
                probes[batch], sizes[batch], n_ranks, threshold_pct
            ):
                yield set_idx, matches + offset, overlaps

    def _traverse(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        n_ranks: int,
        threshold_pct: int,
    ) -> Iterator[tuple]:
        """Traverse the trie once for all probes.

        The overlap with a node's prefix is computed once and reused for all sets below it. A probe is pruned from a
        subtree when it could not reach the threshold even if all remaining tokens matched.
        """
        lengths = np.array([len(tokens) for tokens in probes])
        probe_ids = np.repeat(np.arange(len(probes)), lengths)
        tokens = np.concatenate(probes)
        end_offsets = counts_to_offsets(lengths)[1:]
        membership = np.zeros((n_ranks, len(probes)), np.uint8)
        membership[tokens, probe_ids] = 1
        sorted_keys = probe_ids * n_ranks + tokens

        stack = [
            (
                0,
                len(self._sets),
                0,
                np.arange(len(probes)),
                np.zeros(len(probes), np.int64),
            )
        ]
        while stack:
            low, high, parent_depth, candidates, overlaps = stack.pop()
            depth = self._common_depth(low, high)
            if depth > parent_depth:
                edge = self._sets[low][parent_depth:depth]
                n_remaining = end_offsets[candidates] - np.searchsorted(
                    sorted_keys, candidates * n_ranks + edge[0]
                )
                max_overlaps = overlaps + np.minimum(
                    n_remaining, self._lengths[low:high].max() - parent_depth
                )
                can_match = _is_similar(
                    max_overlaps,
                    sizes[candidates],
                    self._sizes[low:high].min(),
                    threshold_pct,
                )
                if not can_match.any():
                    continue
                candidates = candidates[can_match]
                overlaps = (
                    overlaps[can_match]
                    + membership[edge].sum(axis=0, dtype=np.int32)[candidates]
                )
            while low < high and self._lengths[low] == depth:
                is_match = _is_similar(
                    overlaps, sizes[candidates], self._sizes[low], threshold_pct
                )
                if is_match.any():
                    yield self._order[low], candidates[is_match], overlaps[is_match]
                low += 1
            branches = low + np.flatnonzero(
                np.diff([-1, *(tokens[depth] for tokens in self._sets[low:high])])
            )
            stack += [
                (start, stop, depth, candidates, overlaps)
                for start, stop in zip(branches, [*branches[1:], high])
            ]

    def _common_depth(self, low: int, high: int) -> int:
        """Return the length of the longest common prefix of the sorted sets in ``[low, high)``."""
        max_depth = min(self._lengths[low], self._lengths[high - 1])
        mismatches = np.flatnonzero(
            self._sets[low][:max_depth] != self._sets[high - 1][:max_depth]
        )
        return mismatches[0] if len(mismatches) else max_depth


def _is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: int, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)
