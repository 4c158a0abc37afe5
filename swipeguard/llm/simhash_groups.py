"""Group near-duplicate documents by SimHash, found with ring-ordered segment filters.

A document's 64-bit fingerprint takes each bit by majority over the hashes of its
word shingles.  Documents link when their fingerprints differ in at most
``max_bits`` bits, and groups are the connected components of those links.

Candidate search cuts a fingerprint into segments that lie on a ring.  If two
fingerprints differ in at most d of their bits, then from some segment on, every
run of l consecutive segments differs in at most l * d / segments bits.  The first
segments of such a run have a budget below one bit and must be equal, which gives
the join key; the longer runs are tested on the joined pair before the full
Hamming distance.

Buckets with many different fingerprints are not paired: their members meet at
shared neighbours one bit away instead, which finds the same links in a linear
number of rows.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from swipeguard.llm.arrow_map import TextWorker, add_text_columns
from swipeguard.llm.components import component_labels
from swipeguard.session import work_dir

#: Different fingerprints in one bucket up to which pairs are compared directly.
PAIRED_BUCKET = 64


def simhash(text: str, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of one text.

    A-Z are lower-cased, words are runs without ASCII white space, and a shingle is
    hashed as its words joined by one space (XXH64, seed 42).  Fewer words than a
    shingle count as one shingle; a text without words has the fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42)
                       for a, b in zip(starts, ends[width - 1:].tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):  # bounds the unpacked bits of a long text
        block = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def _fingerprint_worker(shingle_words: int) -> TextWorker:
    return lambda texts: [[simhash(t, shingle_words) for t in texts]]


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with a ``simhash`` column (long); a null text counts as empty."""
    return add_text_columns(docs, text_col, "simhash long",
                            lambda: _fingerprint_worker(shingle_words))


def _ring_masks(segments: int) -> list[list[int]]:
    """For each first segment, the signed bit masks of runs of 1, 2, ... segments on the ring."""
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    single = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(segments)]
    runs = []
    for first in range(segments):
        mask, row = 0, []
        for step in range(segments):
            mask |= single[(first + step) % segments]
            row.append(mask - (1 << 64) if mask >> 63 else mask)
        runs.append(row)
    return runs


def _run_differences(a: Column, b: Column, segments: int, max_bits: int) -> Column:
    """True if every run from the pair's common first segment keeps within its share of the bits."""
    runs = _ring_masks(segments)
    fits = F.lit(True)
    for length in range(1, segments + 1):
        budget = length * max_bits // segments
        if budget == 0:
            continue  # these segments are the join key and equal
        mask = F.element_at(F.array(*[F.lit(r[length - 1]) for r in runs]), F.col("first") + 1)
        fits = fits & (F.bit_count(a.bitwiseXOR(b).bitwiseAND(mask)) <= budget)
    return fits


def links(prints: DataFrame, max_bits: int = 2, segments: int = 9,
          paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all ``simhash`` values at most ``max_bits`` bits apart.

    ``prints`` holds each value once.  Every link returned is a true one; pairs inside a
    crowded bucket may be linked through a third value of the same group instead.
    """
    if not 0 < max_bits < segments:
        raise ValueError("max_bits must be positive and below the number of segments")
    spark = prints.sparkSession
    runs = _ring_masks(segments)
    equal = max(n for n in range(1, segments + 1) if n * max_bits < segments)
    value = F.col("simhash")
    keyed = prints.select("simhash", F.explode(F.array(*[
        F.struct(F.lit(i).alias("first"), value.bitwiseAND(F.lit(runs[i][equal - 1])).alias("part"))
        for i in range(segments)])).alias("key")).select("simhash", "key.first", "key.part")
    shared = (keyed.groupBy("first", "part").agg(F.count("*").alias("members"))
              .where("members > 1"))
    path = work_dir(spark, "simhash-buckets")
    keyed.join(shared, ["first", "part"]).write.parquet(path)
    buckets = spark.read.schema("first int, part long, simhash long, members long").parquet(path)

    small = buckets.where(F.col("members") <= paired_bucket).drop("members")
    left, right = small.withColumnRenamed("simhash", "a"), small.withColumnRenamed("simhash", "b")
    a, b = F.col("a"), F.col("b")
    pairs = (left.join(right, ["first", "part"])
             .where((a < b) & _run_differences(a, b, segments, max_bits)
                    & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)).select("a", "b"))

    crowded = buckets.where(F.col("members") > paired_bucket).select("simhash").distinct()
    return pairs.unionByName(_links_by_neighbour(crowded, max_bits)).distinct()


def _links_by_neighbour(prints: DataFrame, max_bits: int) -> DataFrame:
    """The same links through shared values half the distance away: 65 rows per value for two bits.

    Two values d bits apart share a value ceil(d/2) bits from one and floor(d/2) from the
    other.  For an odd ``max_bits`` the values half-way are tested before linking.
    """
    near = prints.select("simhash", F.col("simhash").alias("meet"))
    reached = near
    for _ in range((max_bits + 1) // 2):
        flips = F.explode(F.array(F.lit(0), *[
            F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i) for i in range(64)]))
        reached = (reached.select("simhash", "meet", flips.alias("flip"))
                   .select("simhash", F.col("meet").bitwiseXOR(F.col("flip")).alias("meet"))
                   .distinct())
    if max_bits % 2 == 0:
        centres = reached.groupBy("meet").agg(F.min("simhash").alias("a"))
        return (reached.join(centres, "meet").where("simhash <> a")
                .select("a", F.col("simhash").alias("b")))
    other = reached.withColumnRenamed("simhash", "b")
    return (reached.withColumnRenamed("simhash", "a").join(other, "meet")
            .where((F.col("a") < F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = 2,
                          segments: int = 9) -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest id in the document's group (itself if alone).
    Null texts count as empty; texts without words share the fingerprint zero and so one
    group.  Repeated rows stay and get the same group; rows with a null id get the group
    of their text.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "simhash")
    fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")), "body",
                 shingle_words).select("id", "simhash").write.parquet(path)
    printed = spark.read.schema(f"id {docs.schema[id_col].dataType.simpleString()}, simhash long"
                                ).parquet(path)
    smallest = printed.groupBy("simhash").agg(F.min("id").alias("smallest"))
    labels = component_labels(links(smallest.select("simhash"), max_bits, segments))
    grouped = smallest.join(labels, smallest.simhash == labels.node, "left").select(
        "simhash", "smallest", F.coalesce("label", "simhash").alias("label"))
    lowest = grouped.groupBy("label").agg(F.min("smallest").alias("component_id"))
    groups = grouped.join(lowest, "label").select("simhash", "component_id")
    return (printed.join(groups, "simhash")
            .select(F.col("id").alias(id_col), "simhash", "component_id"))
