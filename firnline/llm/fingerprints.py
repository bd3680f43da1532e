"""Order MinHash fingerprints, implemented entirely as Spark SQL expressions.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer in a text is paired with
its occurrence index so that duplicates stay distinct. For each of several random permutations of these pairs, the
smallest few are selected, sorted by text position and hashed. Two texts match on an entry only if they contain the
selected k-mers in the same order, so unlike with plain MinHash, reordering passages lowers the similarity.

All permutations come from one sort: the k-mers are placed on a hash ring, and each permutation starts at a different
cut point. Each is uniformly random, and they are nearly independent once a text has several k-mers per permutation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from firnline.llm.frames import null_to_empty, words


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `n_orders` entries, each a hash of `tuple_length` k-mers of `kmer_length` tokens.

    Tokens are words, or characters if `by_character` is set, which suits scripts without spaces. A text shorter than a
    k-mer counts as one k-mer, and null is treated as empty. Identical texts have identical fingerprints. The full text
    is processed in O(n log n) time and O(n) memory. Other columns and duplicate rows do not affect the result.
    """

    kmer_length: int = 2
    tuple_length: int = 2
    n_orders: int = 64
    by_character: bool = False

    def __post_init__(self) -> None:
        if min(self.kmer_length, self.tuple_length, self.n_orders) < 1:
            raise ValueError("Lengths and the number of orders must be at least 1.")

    def signature(self, text: Column | str) -> Column:
        """Return the text's signature as an array of `n_orders` integers."""
        cuts = array(
            *(
                lit(order * 2**64 // self.n_orders - 2**63).cast("long")
                for order in range(self.n_orders)
            )
        )

        def compute_entries(kmers: Column) -> Column:
            return _let(
                _build_hash_ring(kmers),
                lambda ring: transform(cuts, lambda cut: self._entry(kmers, ring, cut)),
            )

        return _let(self._kmers(text), compute_entries)

    def _kmers(self, text: Column | str) -> Column:
        """Return the hash of the k-mer at each position."""

        def hash_kmers(tokens: Column) -> Column:
            starts = sequence(lit(0), greatest(size(tokens) - self.kmer_length, lit(0)))
            return transform(
                starts,
                lambda i: F.hash(
                    *(get(tokens, i + n) for n in range(self.kmer_length))
                ),
            )

        return _let(
            split(null_to_empty(text), "") if self.by_character else words(text),
            hash_kmers,
        )

    def _entry(self, kmers: Column, ring: Column, cut: Column) -> Column:
        """Hash the first `tuple_length` k-mers that follow `cut` on the ring, in text order."""

        def select_positions(start: Column) -> Column:
            selected = (
                _unpack_position(get(ring, (start + n) % size(ring)))
                for n in range(self.tuple_length)
            )
            return array_distinct(array(*selected))

        sorted_positions = sort_array(_let(_bisect_left(ring, cut), select_positions))
        return F.hash(
            cut, transform(sorted_positions, lambda position: get(kmers, position))
        )


def as_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per entry."""
    digits = transform(
        signature,
        lambda entry: lpad(F.hex(entry.cast("long").bitwiseAND(2**32 - 1)), 8, "0"),
    )
    return lower(array_join(digits, ""))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two signatures, from 0 to 1."""
    matches = F.filter(
        zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return size(matches) / size(left)


def _build_hash_ring(kmers: Column) -> Column:
    """Tag each position with the hash of its k-mer and occurrence index, and sort by tag."""

    def rehash_by_occurrence(sorted_kmers: Column) -> Column:
        def is_run_boundary(i: Column) -> Column:
            return ~_unpack_tag(get(sorted_kmers, i)).eqNullSafe(
                _unpack_tag(get(sorted_kmers, i - 1))
            )

        def rehash_run(start: Column, end: Column) -> Column:
            run = F.slice(sorted_kmers, start + 1, coalesce(end, start) - start)
            return transform(
                run,
                lambda packed, i: _pack_tag_position(
                    F.hash(_unpack_tag(packed), i), _unpack_position(packed)
                ),
            )

        def rehash_all_runs(boundaries: Column) -> Column:
            return flatten(
                transform(
                    boundaries,
                    lambda start, i: rehash_run(start, get(boundaries, i + 1)),
                )
            )

        return _let(
            F.filter(sequence(lit(0), size(sorted_kmers)), is_run_boundary),
            rehash_all_runs,
        )

    return sort_array(
        _let(sort_array(transform(kmers, _pack_tag_position)), rehash_by_occurrence)
    )


def _bisect_left(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_count - 1) < value, next_count).otherwise(
            count
        )

    return aggregate(
        sequence(log2(size(sorted_array) + 0.5).cast("int"), lit(0)), lit(0), advance
    )


def _pack_tag_position(tag: Column, position: Column) -> Column:
    """Pack two integers into one long, which sorts much faster than a struct."""
    return shiftleft(tag.cast("long"), 32).bitwiseOR(position.cast("long"))


def _unpack_tag(packed: Column) -> Column:
    return shiftright(packed, 32)


def _unpack_position(packed: Column) -> Column:
    return packed.bitwiseAND(2**32 - 1).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. A direct reference in a lambda would be re-evaluated per element."""
    return get(transform(array(value), body), 0)
