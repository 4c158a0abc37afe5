"""CSV readers and columnar landing keep rows exactly (nulls, blanks, accents, copies)."""

from __future__ import annotations

import os
import tempfile

from swipeguard.schemas import HISTORY_DDL
from swipeguard.sources.columnar import land_columnar, read_columnar, write_orc_snappy

# Made-up rows with the awkward cases: nulls, blanks kept, accents, repeats.
HISTORY = [
    (4000000000000001, 100000000001, 12.5, 1001, 700000000000001, "2025-01-01 10:00:00", "GENUINE"),
    (4000000000000001, 100000000001, 12.5, 1001, 700000000000001, "2025-01-01 10:00:00", "GENUINE"),
    (4000000000000002, None, None, None, None, None, None),
    (4000000000000003, 100000000003, 0.0, 99999, 700000000000003, "01-02-2025 10:00:00", "genuine"),
]
MEMBERS = [
    (4000000000000001, 100000000001, "2019-03-11 15:42:16", "2023-12-02 02:24:54", "united states ", "Zürich"),
    (4000000000000002, None, None, None, "Canada", "A very long invented city name " * 4),
]


def _csv(lines: list[str], header: str | None = None) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part-00000.csv"), "w", encoding="utf-8") as fh:
        if header:
            fh.write(header + "\n")
        for line in lines:
            fh.write(line + "\n")
    return folder


def _field(v) -> str:
    return "" if v is None else str(v)


def test_columnar_landing_round_trips_exactly(spark):
    rows = HISTORY + [(4000000000000004, 1, 1.0, 1, 1, "", "")]
    df = spark.createDataFrame(rows, HISTORY_DDL)
    for fmt, write in (("parquet", lambda d, p: land_columnar(d, p, "parquet", "zstd")),
                       ("orc", write_orc_snappy)):
        path = tempfile.mkdtemp(prefix=f"land-{fmt}-") + "/t"
        write(df, path)
        back = read_columnar(spark, path, fmt)
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
        assert back.where("transaction_dt = ''").count() == 1
        assert back.where("transaction_dt IS NULL").count() == 1
