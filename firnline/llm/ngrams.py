"""Per-task data structures for a Katz backoff model: token chunks and shards of the n-grams of one order.

An n-gram is a pair of ids: its context (the (n-1)-gram ending at the previous token) and its last word. Every order
therefore has the same representation. The id 0 means unseen.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from firnline.llm.arrays import factorize, find, run_start_mask

# Following Katz, counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_WORD_BITS = 38


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Return the amount to subtract from each count from 0 to `MAX_DISCOUNTED_COUNT` + 1, given the counts of counts.

    A count is not discounted if sparse data give no discount ratio between 0 and 1.
    """
    discounts = [0.0] * (MAX_DISCOUNTED_COUNT + 2)
    singletons = counts_of_counts[1]
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * counts_of_counts[
        MAX_DISCOUNTED_COUNT + 1
    ]
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if counts_of_counts[count] and singletons > cutoff_mass:
            turing_ratio = (
                (count + 1)
                * counts_of_counts[count + 1]
                / (count * counts_of_counts[count])
            )
            ratio = (turing_ratio * singletons - cutoff_mass) / (
                singletons - cutoff_mass
            )
            discounts[count] = count * (1 - ratio) if 0 < ratio < 1 else 0.0
    return discounts


def look_up_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    return np.take(discounts, counts, mode="clip")


class ShardLayout(NamedTuple):
    """Sharding scheme for n-grams. A context too frequent for one shard is salted by last word across several."""

    n_shards: int
    piece_tokens: int

    def n_pieces(self, context_counts: np.ndarray) -> np.ndarray:
        return np.clip(-(-context_counts // self.piece_tokens), 1, self.n_shards)


class Ngrams(NamedTuple):
    """The distinct n-grams of a chunk, sorted by shard. Those with an unseen context have no shard and sort last."""

    codes: np.ndarray
    shards: np.ndarray
    contexts: np.ndarray
    n_pieces: np.ndarray
    words: np.ndarray
    lower_probabilities: np.ndarray


class Chunk(NamedTuple):
    """A batch of whole documents, evaluated up to a given n-gram order.

    The first four arrays have one entry per document. `codes` has one per token and indexes the last four, which
    describe the distinct n-grams of that order: last word, id, count, and probability of the word given its context.
    """

    n_tokens: np.ndarray
    learned: np.ndarray
    n_known: np.ndarray
    base_scores: np.ndarray
    codes: np.ndarray
    words: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    probabilities: np.ndarray

    def next_order(
        self, layout: ShardLayout, start_id: int, start_count: int
    ) -> Ngrams:
        """Extend every token's context by one word. The first token of a document uses the given start context."""
        ids = np.append(self.ids, start_id)
        n_pieces = layout.n_pieces(np.append(self.counts, start_count))
        prev_codes = np.roll(self.codes, 1)
        prev_codes[np.cumsum(self.n_tokens) - self.n_tokens] = len(self.ids)
        shards = np.where(ids > 0, ids % layout.n_shards, layout.n_shards).astype(
            np.int32
        )[prev_codes]
        salted = np.flatnonzero((n_pieces > 1)[prev_codes])
        shards[salted] = (
            shards[salted]
            + self.words[self.codes[salted]] % n_pieces[prev_codes[salted]]
        ) % layout.n_shards
        first_idx, codes = factorize(shards, prev_codes, self.codes)
        context = prev_codes[first_idx]
        suffix = self.codes[first_idx]
        return Ngrams(
            codes,
            shards[first_idx],
            ids[context],
            n_pieces[context],
            self.words[suffix],
            self.probabilities[suffix],
        )


class Counts(NamedTuple):
    """A shard's n-gram counts, sorted by context and then word. The last two arrays have one entry per n-gram."""

    contexts: np.ndarray
    n_pieces: np.ndarray
    lower_mass: np.ndarray
    n_followers: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def add_up(
        cls,
        contexts: np.ndarray,
        n_pieces: np.ndarray,
        words: np.ndarray,
        lower_probs: np.ndarray,
        counts: np.ndarray,
    ) -> Counts:
        first_idx, codes = factorize(contexts, words)
        starts = np.flatnonzero(run_start_mask(contexts[first_idx]))
        return cls(
            contexts=contexts[first_idx[starts]],
            n_pieces=n_pieces[first_idx[starts]],
            lower_mass=np.add.reduceat(lower_probs[first_idx], starts),
            n_followers=np.diff(starts, append=len(first_idx)),
            words=words[first_idx],
            counts=np.bincount(codes, counts).astype(np.int64),
        )

    def masses(self, discounts: Sequence[float]) -> np.ndarray:
        """Return each context's total count, total discount, and the lower-order probability mass of its followers."""
        starts = np.cumsum(self.n_followers) - self.n_followers
        sums = [
            np.add.reduceat(values, starts)
            for values in (self.counts, look_up_discounts(self.counts, discounts))
        ]
        return np.column_stack([*sums, self.lower_mass])


class Shard(NamedTuple):
    """A shard of the fitted model. The last two arrays have one entry per n-gram, the others one per context."""

    contexts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray
    n_followers: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def normalise(
        cls,
        local: Counts,
        discounts: Sequence[float],
        salted_contexts: np.ndarray,
        salted_masses: np.ndarray,
    ) -> Shard:
        """Compute backoff weights so each context's probabilities sum to 1, using global masses for salted contexts."""
        contexts, first_idx = np.unique(
            np.concatenate([salted_contexts, local.contexts]), return_index=True
        )
        totals, discount_mass, lower_mass = np.vstack(
            [salted_masses, local.masses(discounts)]
        )[first_idx].T
        # If nothing was discounted, add a pseudocount so that unseen followers keep a non-zero probability.
        pseudocount = discount_mass == 0
        totals = totals + pseudocount
        discount_mass = discount_mass + pseudocount
        n_followers = np.append(local.n_followers, 0)[find(local.contexts, contexts)]
        backoffs = discount_mass / totals / (1 - lower_mass)
        return cls(
            contexts,
            totals.astype(np.int64),
            backoffs,
            n_followers,
            local.words,
            local.counts,
        )


class ShardIndex:
    """Lookup index for a shard's n-grams. The last element of each value array is the default for missing keys."""

    def __init__(self, shard: Shard) -> None:
        self._contexts = shard.contexts
        self._keys = (
            np.repeat(np.arange(len(shard.contexts)) << _WORD_BITS, shard.n_followers)
            | shard.words
        )
        self._counts = np.append(shard.counts, 0)
        self._totals = np.append(shard.totals, 1)
        self._backoffs = np.append(shard.backoffs, 1.0)

    def look_up(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's count, context total, backoff weight and 1-based row in the shard (0 if missing)."""
        context_idx = find(self._contexts, contexts)
        row = find(self._keys, context_idx << _WORD_BITS | words)
        return (
            self._counts[row],
            self._totals[context_idx],
            self._backoffs[context_idx],
            row + 1,
        )
