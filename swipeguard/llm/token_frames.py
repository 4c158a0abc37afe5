"""Token files of independent zstandard frames with a trailing seek table.

File layout, readable by any zstandard tool as one stream:

* data frames, each the 32-bit little-endian token ids of consecutive documents (a long
  document spans frames);
* one frame with the document index: for each document its id, first token and token count
  as 64-bit little-endian integers;
* a skippable frame with the seek table in the public zstandard seekable format: per frame
  its compressed size, its size and the low 32 bits of its XXH64 checksum.

A reader looks up documents in the index and decompresses only the frames that hold them.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from swipeguard.llm.arrow_map import built_once, share_file
from swipeguard.llm.token_bytes import PieceEncoder
from swipeguard.session import work_dir

FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def _open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named by URI or plain path, and the path in it."""
    if uri.startswith("file:"):
        uri = "file:///" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


class FrameWriter:
    """Writes one token file to an open binary stream."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES, level: int = 1):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.pending, self.table, self.index, self.tokens = bytearray(), [], [], 0

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int, ids: bytes) -> None:
        self.index.append((doc_id, self.tokens, len(ids) // 4))
        self.tokens += len(ids) // 4
        self.pending += ids
        while len(self.pending) >= self.frame_bytes:
            self._frame(bytes(self.pending[:self.frame_bytes]))
            del self.pending[:self.frame_bytes]

    def close(self) -> None:
        if self.pending:
            self._frame(bytes(self.pending))
        self._frame(np.array(self.index, dtype="<i8").tobytes())
        entries = b"".join(struct.pack("<III", *row) for row in self.table)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries
                          + struct.pack("<IBI", len(self.table), 0x80, SEEKABLE))


class FrameReader:
    """Reads documents from an open, seekable token file, one frame in memory at a time."""

    def __init__(self, stream):
        self.stream = stream
        stream.seek(-9, 2)
        frames, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("the file has no seek table with checksums")
        stream.seek(-(9 + 12 * frames), 2)
        self.table = list(struct.iter_unpack("<III", stream.read(12 * frames)))
        self.at = [0, *accumulate(row[0] for row in self.table)]
        self.held: tuple[int, bytes] = (-1, b"")
        self.index = np.frombuffer(self._frame(frames - 1), dtype="<i8").reshape(-1, 3)
        self.size = self.table[0][1] if frames > 1 else 1  # all data frames but the last are as long

    def _frame(self, number: int) -> bytes:
        if self.held[0] != number:
            packed, size, checksum = self.table[number]
            self.stream.seek(self.at[number])
            data = zstandard.ZstdDecompressor().decompress(self.stream.read(packed), size)
            if len(data) != size or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {number} is damaged")
            self.held = (number, data)
        return self.held[1]

    def chunks(self, first: int, count: int) -> Iterator[bytes]:
        """The bytes of ``count`` tokens from token ``first`` on, frame by frame."""
        at, end = 4 * first, 4 * (first + count)
        while at < end:
            number, inside = divmod(at, self.size)
            part = self._frame(number)[inside:inside + end - at]
            yield part
            at += len(part)

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int, int, Iterator[bytes]]]:
        """``(doc_id, token count, chunks of its ids)`` of all or the wanted documents."""
        for doc_id, first, count in self.index.tolist():
            if wanted is None or doc_id in wanted:
                yield doc_id, count, self.chunks(first, count)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all documents and write them to token files under ``folder`` in id order.

    Returns the stored list of files: ``path``, ``first_id``, ``tokens``, ``documents`` and
    ``start``, the tokens in all files before it.  Each document ends with ``end_id``; a null
    text counts as empty.  Repeated ids are written one after the other; a null id is an error.

    Each task writes under a name of its own and reports it when the file is complete, so a
    file left by a lost or repeated task is in no list and never read.
    """
    spark = docs.sparkSession
    spec = share_file(spark, tokenizer_file)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first_id = built_once(spec, PieceEncoder), None, None
        end = struct.pack("<I", end_id)
        store, base = _open_store(folder)
        path = f"{base}/tokens-{uuid.uuid4().hex}.zst"
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                if writer is None:
                    store.create_dir(base, recursive=True)
                    writer, first_id = FrameWriter(
                        store.open_output_stream(path, compression=None)), ids[0]
                for doc_id, packed in zip(ids, encoder.encode([t or "" for t in texts])):
                    wide = np.frombuffer(packed, dtype=encoder.dtype).astype("<u4").tobytes()
                    writer.add(doc_id, wide + end)
        if writer is not None:
            writer.close()
            writer.stream.close()
            yield pa.RecordBatch.from_pydict(
                {"path": [path.rsplit("/", 1)[1]], "first_id": [first_id],
                 "tokens": [writer.tokens], "documents": [len(writer.index)]})

    listed = work_dir(spark, "token-file-list")
    schema = "path string, first_id long, tokens long, documents long"
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(write, schema).write.parquet(listed))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return (spark.read.schema(schema).parquet(listed)
            .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document in the listed token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the tokens of all documents before it.  Files are read in parallel, a
    frame at a time; damaged frames raise an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_store(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                with store.open_input_file(f"{base}/{name}") as stream:
                    for doc_id, count, chunks in FrameReader(stream).documents():
                        checksum = 0
                        for chunk in chunks:
                            checksum = zlib.crc32(chunk, checksum)
                        rows.append((doc_id, start, count, checksum))
                        start += count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("path", "start").repartition(partitions, "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
