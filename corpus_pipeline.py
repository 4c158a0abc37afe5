"""Clean a corpus and pack it for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored as
Parquet and read again as the next stage's ``docs``.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from swipeguard.llm import curve_packing, fertility, jobs, repeated_lines, secret_scan, simhash_groups
from swipeguard.session import work_dir


def _with_text(docs: DataFrame, changed: DataFrame, text_col: str) -> DataFrame:
    """``changed`` with the columns of ``docs``; text and its length come from ``text_col``."""
    text = F.col(text_col)
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return changed.select(*[fresh[c].alias(c) if c in fresh else F.col(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = fertility.judge_quality(docs, jobs.tokenizer_path(jobs.PIECE_MODEL),
                                     jobs.labelled_bands(spark, data_dir))
    return judged.where("kept").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of passages; one that is all repeats goes."""
    cut = repeated_lines.drop_repeated_lines(docs)
    return _with_text(docs, cut.where("removed_lines = 0 or trim(text) <> ''"), "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash_groups.near_duplicate_groups(docs, shingle_words=3, max_bits=2)
    first = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with every secret found replaced by a mask."""
    return _with_text(docs, secret_scan.scan_secrets(docs), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Full training sequences of the remaining documents: the token ids of every piece, and its place."""
    return curve_packing.pack_documents(docs, jobs.tokenizer_path(jobs.WORD_TOKENIZER), jobs.END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("near dedup", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` under ``data_dir``; each result is stored for the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_dir(spark, f"corpus-stage-{number}")
        result = stage(spark, docs, data_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
