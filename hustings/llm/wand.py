"""Block-max WAND search (Ding and Suel, 2011) over one shard of an inverted index.

Posting lists are split into blocks, each storing its maximum impact. Documents are scanned in
order. A *pivot* is a document whose block maxima sum to at least the query's threshold, the k-th
best score so far. Only pivots are scored, and each hit raises the threshold. A query reads none of
the shard's postings if even the sum of its list-level maxima is below the threshold.

Block sizes vary, as in Mallia et al. (2017): a few documents for long lists, and one posting for
short lists, where a wider block would give no useful bound. Instead of advancing cursors per query,
upper bounds are vectorized across queries and pivots are selected one document range at a time.
"""

from dataclasses import dataclass

import numpy as np

from hustings.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    runs,
)

BLOCK_DOCUMENTS = 4
# A posting list is long if it covers at least 1 / LONG_LIST of the shard's documents.
LONG_LIST = 12
# Upper bounds are summed in float32, so scale them by this factor to allow for rounding error.
_BOUND_MARGIN = 1.001
_CELLS = 1 << 19


@dataclass(frozen=True)
class Queries:
    """A batch of weighted-term queries, each with a ``(floor, floor_id)`` cutoff hits must beat.

    Each term's score contribution is rounded to an integer, so sums are order-independent.
    """

    vocabulary: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    floors: np.ndarray
    floor_ids: np.ndarray


@dataclass(frozen=True)
class Hits:
    """Search results as parallel arrays of query index, document id and score."""

    queries: np.ndarray
    doc_ids: np.ndarray
    scores: np.ndarray

    @staticmethod
    def best(batches: "list[Hits]", k: int) -> "Hits":
        """Return each query's top ``k`` hits by descending score, breaking ties by smaller id."""
        queries, doc_ids, scores = map(
            np.concatenate, zip(*(vars(b).values() for b in batches))
        )
        order = np.lexsort((doc_ids, -scores, queries))
        starts, counts = runs(queries[order])
        order = order[concat_ranges(starts, np.minimum(counts, k))]
        return Hits(queries[order], doc_ids[order], scores[order])


class ShardSearcher:
    """Searches posting lists using block maxima. ``n_scored`` counts pivots across all searches."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        list_sizes: np.ndarray,
        postings: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids, self._terms = doc_ids, terms
        self._postings, self._impacts = postings, impacts
        self._sizes = list_sizes
        self._starts = lengths_to_offsets(list_sizes)
        self._list_maxima = np.maximum.reduceat(impacts, self._starts[:-1])
        long_lists = np.flatnonzero(
            list_sizes * LONG_LIST >= max(len(doc_ids), 2 * LONG_LIST)
        )
        self._columns = np.full(len(terms), -1)
        self._columns[long_lists] = np.arange(len(long_lists))
        # Store long lists as a dense matrix by document, so seeking to a pivot is one lookup.
        n_blocks = -(-len(doc_ids) // BLOCK_DOCUMENTS)
        self._long = np.zeros((n_blocks * BLOCK_DOCUMENTS, len(long_lists)))
        entries = concat_ranges(self._starts[long_lists], list_sizes[long_lists])
        self._long[postings[entries], parent_indices(list_sizes[long_lists])] = impacts[
            entries
        ]
        blocks = self._long.reshape(n_blocks, BLOCK_DOCUMENTS, len(long_lists))
        self._block_maxima = blocks.max(axis=1).astype(np.float32).T
        self.n_scored = 0

    def search(self, queries: Queries, k: int) -> Hits:
        """Return the shard's top ``k`` documents per query, among those that beat its cutoff."""
        lists = find_sorted(self._terms, queries.vocabulary).take(queries.terms)
        n_terms = np.diff(queries.offsets)
        bounds = np.rint(queries.weights * np.append(self._list_maxima, 0).take(lists))
        has_no_pivot = (
            np.bincount(parent_indices(n_terms), bounds, len(n_terms)) < queries.floors
        )
        lists[np.repeat(has_no_pivot, n_terms)] = -1
        scan_sizes = np.append(np.where(self._columns < 0, self._sizes, 0), 0).take(
            lists
        )
        cumulative_cost = lengths_to_offsets(scan_sizes)[queries.offsets]
        cumulative_cost += np.arange(len(cumulative_cost)) * sum(self._long.shape)
        results = []
        for chunk in chunk_slices(cumulative_cost, _CELLS):
            offsets = queries.offsets[chunk.start : chunk.stop + 1]
            entries = offsets[0] + np.flatnonzero(lists[offsets[0] : offsets[-1]] >= 0)
            rows = parent_indices(np.diff(np.searchsorted(entries, offsets)))
            cutoffs = (queries.floors[chunk], queries.floor_ids[chunk])
            hits = self._traverse(
                rows, lists[entries], queries.weights[entries], *cutoffs, k
            )
            results.append(Hits(hits.queries + chunk.start, hits.doc_ids, hits.scores))
        return Hits.best(results, k)

    def _traverse(
        self,
        rows: np.ndarray,
        lists: np.ndarray,
        weights: np.ndarray,
        cutoff_scores: np.ndarray,
        cutoff_ids: np.ndarray,
        k: int,
    ) -> Hits:
        n_queries = len(cutoff_scores)
        n_long = self._long.shape[1]
        columns = self._columns[lists]
        short = np.flatnonzero(columns < 0)
        long = np.flatnonzero(columns >= 0)
        short_scores = self._sum_lists(
            rows[short], lists[short], weights[short], n_queries
        )
        rows = rows[long]
        columns = columns[long]
        weights = weights[long]
        weight_matrix = np.zeros((n_queries, n_long), np.float32)
        weight_matrix[rows, columns] = weights * _BOUND_MARGIN
        long_bounds = weight_matrix @ self._block_maxima + n_long
        bounds = short_scores + np.repeat(long_bounds, BLOCK_DOCUMENTS, axis=1)

        offsets = lengths_to_offsets(np.bincount(rows, minlength=n_queries))
        thresholds = np.maximum(cutoff_scores, 1)
        top_hits = Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        start = 0
        while start < len(self._doc_ids):
            end = min(2 * (start + k), len(self._doc_ids))
            query, doc = np.nonzero(bounds[:, start:end] >= thresholds[:, None])
            doc, start = doc + start, end
            scores = short_scores[query, doc] + self._score(
                query, doc, offsets, columns, weights
            )
            ids = self._doc_ids[doc]
            beats_cutoff = (scores > cutoff_scores[query]) | (ids < cutoff_ids[query])
            is_hit = (scores >= thresholds[query]) & beats_cutoff
            top_hits = Hits.best(
                [top_hits, Hits(query[is_hit], ids[is_hit], scores[is_hit])], k
            )
            run_starts, counts = runs(top_hits.queries)
            kth_indices = run_starts[counts == k] + k - 1
            thresholds[top_hits.queries[kth_indices]] = top_hits.scores[kth_indices]
        return top_hits

    def _sum_lists(
        self, rows: np.ndarray, lists: np.ndarray, weights: np.ndarray, n_queries: int
    ) -> np.ndarray:
        """Sum the score contributions of entire posting lists into a query-by-document matrix."""
        sizes = self._sizes[lists]
        n_docs = len(self._long)
        entries = concat_ranges(self._starts[lists], sizes)
        cells = np.repeat(rows * n_docs, sizes) + self._postings.take(entries)
        term_scores = np.rint(np.repeat(weights, sizes) * self._impacts.take(entries))
        return np.bincount(cells, term_scores, n_queries * n_docs).reshape(
            n_queries, n_docs
        )

    def _score(
        self,
        queries: np.ndarray,
        docs: np.ndarray,
        offsets: np.ndarray,
        columns: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return the contribution of the long posting lists to each pivot's score."""
        self.n_scored += len(docs)
        sizes = np.diff(offsets)[queries]
        scores = np.zeros(len(docs))
        for chunk in chunk_slices(lengths_to_offsets(sizes), _CELLS // 8):
            entries = concat_ranges(offsets[queries[chunk]], sizes[chunk])
            cells = np.repeat(
                docs[chunk] * self._long.shape[1], sizes[chunk]
            ) + columns.take(entries)
            term_scores = np.rint(weights.take(entries) * self._long.take(cells))
            scores[chunk] = np.diff(
                lengths_to_offsets(term_scores.astype(np.int64))[
                    lengths_to_offsets(sizes[chunk])
                ]
            )
        return scores
