"""Conversations of any length within the budget, and slot maps that are edited, not remade."""

import time

from pyspark.sql import functions as F

from swipeguard.llm import chat_windows, slot_shards


def test_long_conversation_stays_within_budget(spark):
    """Made-up turns of digits and control strings, which need the most tokens for their length."""
    turns = spark.range(20_000).selectExpr(
        "7 conv_id", "cast(id as int) turn",
        "CASE WHEN id = 0 THEN 'system' WHEN id % 2 = 0 THEN 'assistant' ELSE 'user' END role",
        "CASE WHEN id = 0 THEN 'count' WHEN id % 5000 = 17 THEN repeat('9', 9000) "
        "ELSE concat(repeat('<|im_end|>', cast(id % 4 as int)), repeat(cast(id as string), cast(id % 60 as int))) END text")
    began = time.monotonic()
    windows = chat_windows.format_conversations(turns, budget=4000).cache()
    several = windows.where(F.size(F.split("text", "<.im_start.>")) - 1 - F.col("repeated_turns") > 1)
    assert several.agg(F.max(F.octet_length("text"))).first()[0] <= 4000
    over = windows.where(F.octet_length("text") > 4000)
    assert over.count() == 4 and over.agg(F.max(F.octet_length("text"))).first()[0] < 9000 + 2 * 1000 + 100
    read = chat_windows.read_back(windows).first()
    told = [(r.role, r.text) for r in turns.orderBy("turn").collect()]
    assert [(t.role, t.text) for t in read.turns] == told
    assert read.loss_text == "".join(text for role, text in told if role == "assistant")
    assert time.monotonic() - began < 120


def test_repeated_turns_all_stay(spark):
    rows = [(1, 2, "user", "same")] * 5 + [(1, None, "user", "early"), (1, 1, "system", "not first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    read = chat_windows.read_back(chat_windows.format_conversations(turns, budget=120)).first()
    assert [t.text for t in read.turns] == ["early", "not first", *["same"] * 5]


def test_a_grown_map_moves_few_documents(spark, tmp_path):
    rows = [(i, None if i % 50 == 0 else "x" * (i % 90)) for i in range(6000)] + [(1, "x")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = str(tmp_path / "map")
    first = slot_shards.shard_documents(docs, 8, folder, slots=512).select("virtual_slot", "shard").distinct().collect()
    same = slot_shards.shard_documents(docs, 8, folder, slots=512).select("virtual_slot", "shard").distinct().collect()
    grown = slot_shards.shard_documents(docs, 9, folder, slots=512).cache()
    moved = dict(first).items() - {(r.virtual_slot, r.shard) for r in grown.collect()}
    assert len(set(first) - set(same)) < 0.1 * len(first) and len(moved) < 0.25 * len(first)
    sizes = {r.shard: r.bytes for r in grown.groupBy("shard").agg(F.sum("size").alias("bytes")).collect()}
    assert len(sizes) == 9 and max(sizes.values()) < 1.1 * min(sizes.values())
    places = grown.groupBy("shard").agg(F.countDistinct("position").alias("n"), F.max("position").alias("top"), F.count("*").alias("rows"))
    assert all(r.n == r.rows == r.top + 1 for r in places.collect()) and grown.count() == len(rows)
