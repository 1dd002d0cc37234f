"""A block-max inverted index for exact top-k search over sparse non-negative vectors.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All posting
lists are split into blocks at the same entry IDs, and the maximum weight of each block is stored. These
maxima give an upper bound on a query's score in each block, so blocks are scored in descending order of
that bound until no remaining block can reach the k-th best score. A cell is a (term, block) pair. Only
non-empty cells are stored, so the index size scales with the postings regardless of vocabulary size.
"""

from collections.abc import Sequence

import numpy as np

from stockflow.llm.words import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from stockflow.session import register_module_by_value

register_module_by_value(__name__)

# Round scores to this many digits so that floating-point summation order never breaks a tie.
_DIGITS = 12

SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index over ``(term_ids, weights)`` vectors, with all term IDs less than ``num_terms``."""

    def __init__(
        self, vectors: Sequence[SparseVector], num_terms: int, block_entries: int = 128
    ) -> None:
        self.block_entries = block_entries
        self.blocks = len(vectors) // block_entries + 1
        entry_ids = offsets_to_parent_indices(
            sizes_to_offsets(np.array([len(ids) for ids, _ in vectors], np.int64))
        )
        term_ids = np.concatenate([np.empty(0, np.int64), *(ids for ids, _ in vectors)])
        weights = np.concatenate([np.empty(0), *(values for _, values in vectors)])

        cells = term_ids * self.blocks + entry_ids // block_entries
        order = np.argsort(cells, kind="stable")
        self.places = (entry_ids[order] % block_entries).astype(np.int32)
        self.weights = weights[order]
        nonempty_cells, sizes = np.unique(cells, return_counts=True)
        self.starts = sizes_to_offsets(sizes)
        self.maxima = np.maximum.reduceat(self.weights, self.starts[:-1])
        self.cell_blocks = (nonempty_cells % self.blocks).astype(np.int32)
        self.first_cells = sizes_to_offsets(
            np.bincount(nonempty_cells // self.blocks, minlength=num_terms)
        )

    def search(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top ``k`` entries by positive inner product, breaking ties by lowest ID."""
        term_ids, weights = query
        sizes = self.first_cells[term_ids + 1] - self.first_cells[term_ids]
        cells = concat_ranges(self.first_cells[term_ids], sizes)
        weights = np.repeat(weights, sizes)
        upper_bounds = np.bincount(
            self.cell_blocks[cells], weights * self.maxima[cells], self.blocks
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        entry_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 10.0**-_DIGITS
        batch_size = 2
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            block_scores = self._score_blocks((cells, weights), blocks)
            block_indices, offsets = np.nonzero(block_scores >= threshold)
            entry_ids = np.concatenate(
                [entry_ids, blocks[block_indices] * self.block_entries + offsets]
            )
            scores = np.concatenate([scores, block_scores[block_indices, offsets]])
            top_k = np.lexsort((entry_ids, -scores))[:k]
            entry_ids = entry_ids[top_k]
            scores = scores[top_k]
            threshold = scores[-1] if len(scores) == k else threshold
            pending = pending[upper_bounds[pending] + 10.0**-_DIGITS >= threshold]
            batch_size = batch_size * 4
        return entry_ids, scores

    def _score_blocks(self, query: SparseVector, blocks: np.ndarray) -> np.ndarray:
        """Score every entry in ``blocks`` against a query given as cell indices and their term weights."""
        ranks = np.full(self.blocks, -1)
        ranks[blocks] = np.arange(len(blocks))
        ranks = ranks[self.cell_blocks[query[0]]]
        mask = ranks >= 0
        cells, weights = query[0][mask], query[1][mask]
        sizes = self.starts[cells + 1] - self.starts[cells]
        postings = concat_ranges(self.starts[cells], sizes)
        score_indices = (
            np.repeat(ranks[mask] * self.block_entries, sizes) + self.places[postings]
        )
        products = np.repeat(weights, sizes) * self.weights[postings]
        scores = np.bincount(score_indices, products, len(blocks) * self.block_entries)
        return scores.round(_DIGITS).reshape(len(blocks), -1)
