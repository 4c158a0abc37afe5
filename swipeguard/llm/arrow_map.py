"""Add columns computed from a text column by Python code, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Rows handed to the Python code at a time, so that long texts are not all copied at once.
ROWS_AT_ONCE = 256

T = TypeVar("T")
TextWorker = Callable[[list[str]], list[list]]


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a model file's bytes, read here, with room for what workers build from them."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast({"content": file.read()})


def built_once(shared: Broadcast, build: Callable[[bytes], T]) -> T:
    """``build(content)`` of a shared file, kept by the Python worker for its later tasks.

    A worker holds a broadcast value as long as tasks use it, so caches inside live on too.
    """
    held = shared.value
    if "built" not in held:
        held["built"] = build(held["content"])
    return held["built"]


def add_text_columns(df: DataFrame, text_col: str | Column, new: str,
                     make_worker: Callable[[], TextWorker]) -> DataFrame:
    """``df`` with the columns declared in ``new`` (a DDL string) appended.

    ``text_col`` names a column or is an expression over them.  ``make_worker`` runs once per
    task and returns a function from a list of texts (null becomes the empty text) to one list
    of values per new column.  An input column that has the name of a new one is replaced.
    """
    text = df[text_col] if isinstance(text_col, str) else text_col
    added = StructType.fromDDL(new)
    names = {n.lower() for n in added.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in names]
    source = df.select(*[df[f.name].alias(f"c{i}") for i, f in enumerate(kept)],
                       text.cast("string").alias("text_in"))
    schema = StructType([*kept, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        worker = make_worker()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(part.num_columns - 1).to_pylist()]
                values = worker(texts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(v, t) for v, t in zip(values, types))],
                    names=schema.names)

    return source.mapInArrow(run, schema)
