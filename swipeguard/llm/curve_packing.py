"""Pack tokenized documents into fixed-length sequences along a space-filling curve.

Each document's bag of token ids is hashed to a direction in a few dimensions by a fixed
random projection.  The Hilbert curve visits the cells of that space so that neighbours on
the curve are neighbours in the space.  Documents are sorted by their place on the curve,
and sequences are cut from the sorted run of tokens, so a sequence holds similar documents
and only the very last one can need padding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from swipeguard.llm.arrow_map import TextWorker, add_text_columns, built_once, share_file
from swipeguard.llm.ordering import with_running_start
from swipeguard.llm.token_bytes import PieceEncoder
from swipeguard.session import work_dir

DIMENSIONS = 4
BITS = 12


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of integer cell coordinates below ``2**bits``.

    Walks from the coarsest bit down: the bits set so far reflect and exchange the axes of
    the finer ones; the Gray code of the turned coordinates, read across axes, is the key.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(axes):
            high = (x[axis] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def _place_worker(spec, end_id: int) -> TextWorker:
    encoder = built_once(spec, PieceEncoder)
    size = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
    directions = np.random.default_rng(7).choice(
        np.array([-1, 1], dtype=np.float32), size=(size, DIMENSIONS))
    end = np.array([end_id], dtype=encoder.dtype).tobytes()

    def place(texts: list[str]) -> list[list]:
        packed = encoder.encode(texts)
        sums = np.zeros((len(texts), DIMENSIONS))
        for row, ids in enumerate(packed):
            if ids:
                tokens = np.frombuffer(ids, dtype=encoder.dtype)
                found, counts = np.unique(tokens, return_counts=True)
                weights = np.log1p(counts)
                sums[row] = weights @ directions[found] / np.linalg.norm(weights)
        # A projected sum is close to a standard normal value; spread four deviations over the cells.
        cells = np.clip((sums / 8 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
        whole = [ids + end for ids in packed]
        return [hilbert_key(cells, BITS).tolist(), [len(w) // encoder.dtype.itemsize for w in whole],
                whole]

    return place


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents, each ended by ``end_id``, into sequences of ``length`` tokens.

    One row per piece: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``ids`` (32-bit little-endian token ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Every sequence but the last is full.  Null texts count as
    empty and give just the end token.  Equal texts lie next to each other; repeated ids are
    told apart by row, and an empty table gives an empty result.

    The encoded documents are stored once.  Only their keys and lengths are sorted.
    """
    spark = docs.sparkSession
    spec = share_file(spark, tokenizer_file)
    stored = PieceEncoder(spec.value["content"]).dtype
    path = work_dir(spark, "encoded")
    (add_text_columns(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")), "body",
                      "curve_key long, doc_tokens long, packed binary",
                      lambda: _place_worker(spec, end_id))
     .select("id", "curve_key", "doc_tokens", "packed", F.monotonically_increasing_id().alias("row_no"))
     .write.parquet(path))
    id_type = docs.schema[id_col].dataType.simpleString()
    encoded = spark.read.schema(
        f"id {id_type}, curve_key long, doc_tokens long, packed binary, row_no long").parquet(path)
    placed = with_running_start(encoded.select("curve_key", "id", "row_no", "doc_tokens"),
                                ["curve_key", "id", "row_no"], "doc_tokens", "first")
    schema = (f"{id_col} {id_type}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            pieces: list[tuple] = []
            for doc, packed, tokens, first in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(packed, dtype=stored).astype("<u4").tobytes()
                at = 0
                while at < tokens:
                    offset = (first + at) % length
                    size = min(length - offset, tokens - at)
                    pieces.append((doc, at, size, ids[4 * at:4 * (at + size)], tokens,
                                   (first + at) // length, offset))
                    at += size
            types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(),
                     pa.int64(), pa.int64()]
            columns = list(zip(*pieces)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return (encoded.select("row_no", "id", "packed", "doc_tokens")
            .join(placed.select("row_no", "first"), "row_no")
            .select("id", "packed", "doc_tokens", "first").mapInArrow(cut, schema))
