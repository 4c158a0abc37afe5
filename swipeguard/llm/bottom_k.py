"""Document fingerprints: the k smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole.  Two sketches estimate how much two
texts share: resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from swipeguard.llm.native import bind

K = 128
SHINGLE_WORDS = 5
HASH_BITS = 48


def sketch(text: Column, k: int = K, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Ascending array of at most ``k`` distinct shingle hashes; empty for null or wordless texts.

    Words are runs without white space; fewer words than a shingle count as one shingle.
    """
    words = F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"),
                                 lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - shingle_words, F.lit(0))
        joined = F.transform(F.sequence(F.lit(0), last), lambda at: F.shiftrightunsigned(
            F.xxhash64(*[F.get(hashes, at + step) for step in range(shingle_words)]), 64 - HASH_BITS))
        smallest = F.slice(F.array_sort(F.array_distinct(joined)), 1, k)
        return F.when(F.size(hashes) == 0, F.slice(joined, 1, 0)).otherwise(smallest)

    return bind(words, shingles)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the two texts' distinct shingles that both have; 1 for two empty sketches."""
    return bind(merge(a, b, k), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        (k - 1) * float(1 << HASH_BITS) / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's distinct shingles that the second has too."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The sketch as one string of fixed-width hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.lpad(F.hex(h), HASH_BITS // 4, "0"))), "")
