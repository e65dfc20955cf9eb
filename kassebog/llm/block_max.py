"""Exact nearest neighbour search over sparse vectors using a block-max inverted index.

The pruning follows Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011).
"""

from __future__ import annotations

import numpy as np

from kassebog.llm.batches import offsets_of

BLOCK_EXAMPLES = 64


def _expand_ranges(
    bounds: np.ndarray, range_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices and the lengths of the selected ranges in ``bounds``."""
    lengths = bounds[range_ids + 1] - bounds[range_ids]
    offsets = offsets_of(lengths)
    return (
        np.repeat(bounds[range_ids] - offsets[:-1], lengths) + np.arange(offsets[-1]),
        lengths,
    )


class BlockMaxIndex:
    """An inverted index of positively weighted postings, split into runs by term and example block.

    The maximum weight of each run gives an upper bound on a block's scores. The bounds are
    tightest when similar examples have adjacent IDs.
    """

    def __init__(
        self, offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        example_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        order = np.argsort(terms, kind="stable")
        self._examples = example_ids[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._examples // BLOCK_EXAMPLES
        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_bounds = np.append(run_starts, len(terms))
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_bounds = np.searchsorted(terms[run_starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, exclude_id: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and inner products of up to ``k`` top examples that share a query term.

        Results omit ``exclude_id`` and are sorted by descending score, then ascending ID. Blocks
        are scored in descending order of upper bound, in batches that double in size, until no
        remaining bound reaches the k-th score.
        """
        runs, lengths = _expand_ranges(self._term_bounds, terms)
        run_weights = np.repeat(weights, lengths)
        run_blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(run_blocks, run_weights * self._run_maxima[runs])
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            block_to_slot = np.full(len(upper_bounds), -1)
            block_to_slot[batch] = np.arange(len(batch))
            in_batch = block_to_slot[run_blocks] >= 0
            postings, lengths = _expand_ranges(self._run_bounds, runs[in_batch])
            blocks, offsets_in_block = np.divmod(
                self._examples[postings], BLOCK_EXAMPLES
            )
            products = self._weights[postings] * np.repeat(
                run_weights[in_batch], lengths
            )
            batch_scores = np.bincount(
                block_to_slot[blocks] * BLOCK_EXAMPLES + offsets_in_block, products
            )
            hits = np.flatnonzero(batch_scores)
            example_ids = (
                batch[hits // BLOCK_EXAMPLES] * BLOCK_EXAMPLES + hits % BLOCK_EXAMPLES
            )
            top_ids = np.append(top_ids, example_ids[example_ids != exclude_id])
            scores = np.append(scores, batch_scores[hits][example_ids != exclude_id])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids, scores = top_ids[top_k], scores[top_k]
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return top_ids, scores
