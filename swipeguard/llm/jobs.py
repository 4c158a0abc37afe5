"""The corpus operators applied to the tables of a data folder.

Each job takes the session and the folder that holds ``documents.parquet`` and returns its
whole result.  Tokenizer files come from the folder given, by default the one named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from swipeguard.llm import (bottom_k, bpe_automaton, chat_windows, curve_packing, fertility,
                            infilling, periodic_runs, personal_data, repeated_lines, secret_scan, simhash_groups,
                            slot_shards, token_frames)
from swipeguard.session import work_dir

WORD_TOKENIZER, BYTE_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns or "*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return repeated_lines.drop_repeated_lines(documents(spark, data_dir, "doc_id", "text"))


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and decoded text."""
    return bpe_automaton.encoding_digests(
        documents(spark, data_dir, "doc_id", "text"), tokenizer_path(WORD_TOKENIZER, tokenizers)
    ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the formatted windows."""
    read = chat_windows.read_back(chat_windows.format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")


def measured_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The measures of every document, stored without the texts."""
    measured = fertility.measure_texts(documents(spark, data_dir, "doc_id", "text", "lang"),
                                       tokenizer_path(PIECE_MODEL, tokenizers)).drop("text")
    path = work_dir(spark, "text-measures")
    measured.write.parquet(path)
    return spark.read.schema(measured.schema).parquet(path)


def bands_of_labelled(measured: DataFrame, data_dir: str) -> dict[str, fertility.Band]:
    """Bands from all measured documents that are labelled as good."""
    labels = measured.sparkSession.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1")
    return fertility.bands_of(measured.join(labels, "doc_id", "left_semi"))


def labelled_bands(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> dict[str, fertility.Band]:
    """Bands from all documents labelled as good."""
    return bands_of_labelled(measured_documents(spark, data_dir, tokenizers), data_dir)


def quality_verdicts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measured = measured_documents(spark, data_dir, tokenizers)
    judged = fertility.judge_measures(measured, bands_of_labelled(measured, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "chars_per_token", "byte_share", "relative_entropy", "script")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    return secret_scan.scan_secrets(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """The shard and place of every document, with near-equal bytes per shard."""
    placed = slot_shards.shard_documents(documents(spark, data_dir, "doc_id", "text"), shards,
                                         work_dir(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents cut into full sequences of 4096 tokens, similar ones together."""
    return sequence_checksums(documents(spark, data_dir, "doc_id", "text"), tokenizers)


def sequence_checksums(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    pieces = curve_packing.pack_documents(docs, tokenizer_path(WORD_TOKENIZER, tokenizers), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to seekable token files and list what is read back from them."""
    folder = work_dir(spark, "token-files")
    written = token_frames.write_token_files(documents(spark, data_dir, "doc_id", "text"),
                                             tokenizer_path(BYTE_TOKENIZER, tokenizers), END_ID, folder)
    return token_frames.read_token_files(written, folder)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return hex_groups(simhash_groups.near_duplicate_groups(documents(spark, data_dir, "doc_id", "text")))


def hex_groups(groups: DataFrame) -> DataFrame:
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                         "component_id")


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: how many, the longest, and digests of all and of what is left."""
    found = periodic_runs.collapse_runs(docs)
    # The longest run comes first; of equal ones the earliest, then the one with the shortest period.
    ranked = F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    top = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.get(ranked, F.lit(0)).alias("top"),
                       F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
    length = -F.col("top.less")
    return top.select("doc_id", "n_runs", "top.start", length.alias("length"), "top.period",
                      F.floor(length * 1000 / F.col("top.period")).alias("exponent_milli"), "runs_sha256",
                      "collapsed_sha256")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document was rearranged for infilling, with digests of the result and of the text rebuilt from it."""
    made = infilling.fill_in_middle(documents(spark, data_dir, "doc_id", "text"))
    rebuilt = infilling.restored_text(F.col("fim_text"), F.col("fim_form"))
    return made.select("doc_id", F.col("n_units").alias("n"), F.col("fim_form").alias("form"), "prefix_chars",
                       "middle_chars", F.sha2("fim_text", 256).alias("output_sha256"),
                       F.sha2(rebuilt, 256).alias("restored_sha256"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = personal_data.find_personal_data(documents(spark, data_dir, "doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = personal_data.pattern_only(F.col("personal"))
    return found.select("doc_id", *map(count, personal_data.PATTERN_KINDS), F.sha2(personal_data.as_text(by_pattern), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("personal")).alias("spans"))
