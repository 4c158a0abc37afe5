"""Spread documents over shards through a fixed number of virtual slots.

A document's id is hashed to one of thousands of slots, which never changes.  A small table
maps slots to shards.  Rebalancing edits that table from the bytes counted per slot and
stores it as a new version; only documents in edited slots move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from swipeguard.plans.publish import complete_versions, publish, read_current

SLOTS = 4096


def slot_of(id_col: str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Rows and bytes per slot of ``docs(virtual_slot, size)``; empty slots have zeros."""
    counted = docs.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(counted, "virtual_slot", "left").fillna(0)


def balance(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map ``(virtual_slot, shard)`` with near-equal bytes per shard.

    With a ``previous`` map, a shard keeps its slots, largest first, up to an equal share; only
    the rest, and slots of shards that are gone, are dealt anew.  Free slots go, largest first,
    to the shard with the fewest bytes.  The number of slots is fixed, so all of this is a
    small single-row computation whatever the data's size.
    """
    if previous is None:
        held = sizes.withColumn("home", F.lit(None).cast("int"))
    else:
        share = sizes.agg((F.sum("bytes") / shards).alias("share"))
        order = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
        held = (sizes.join(previous, "virtual_slot", "left").crossJoin(F.broadcast(share))
                .withColumn("filled", F.sum("bytes").over(order))
                .withColumn("home", F.when((F.col("shard") < shards)
                                           & (F.col("filled") <= F.col("share")), F.col("shard"))))
    entry = F.struct(F.col("home").isNull().alias("free"), (-F.col("bytes")).alias("less"),
                     "virtual_slot", "home", "bytes")
    listed = held.agg(F.array_sort(F.collect_list(entry)).alias("entries"))

    def place(state: Column, slot: Column) -> Column:
        lightest = (F.array_position(state.loads, F.array_min(state.loads)) - 1).cast("int")
        return F.transform(F.array(F.coalesce(slot.home, lightest)), lambda shard: F.struct(
            F.transform(state.loads, lambda load, at: load + F.when(at == shard, slot.bytes).otherwise(0))
            .alias("loads"),
            F.concat(state.placed, F.array(shard)).alias("placed")))[0]

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"),
                     F.slice(F.array(F.lit(0)), 1, 0).alias("placed"))
    placed = F.aggregate("entries", start, place, lambda state: state.placed)
    return (listed.select(F.explode(F.arrays_zip(F.col("entries.virtual_slot").alias("slot"),
                                                 placed.alias("shard"))).alias("pair"))
            .select(F.col("pair.slot").alias("virtual_slot"), F.col("pair.shard").alias("shard")))


def next_map(sizes: DataFrame, shards: int, folder: str) -> DataFrame:
    """The newest map under ``folder``, edited for these sizes and shards and stored there as a new version.

    Older versions stay.  Without any, a first map is made.
    """
    spark = sizes.sparkSession
    previous = read_current(spark, folder) if complete_versions(spark, folder) else None
    return spark.read.schema("virtual_slot int, shard int").parquet(
        publish(balance(sizes, shards, previous).coalesce(1), folder))


def assign_shards(docs: DataFrame, sizes: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``docs(doc_id, virtual_slot, ...)`` with its ``shard`` and ``position`` there, from 0 without gaps.

    Positions run through a shard's slots in order, so each slot is numbered by itself.  The
    joined table has one row per slot and is broadcast.
    """
    before = (Window.partitionBy("shard").orderBy("virtual_slot")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("slot_start"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (docs.withColumn("row_in_slot", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("position", F.col("slot_start") + F.col("row_in_slot"))
            .drop("slot_start", "row_in_slot"))


def shard_documents(docs: DataFrame, shards: int, folder: str, id_col: str = "doc_id",
                    text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Each document's ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``position``.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none.  Repeated ids share a
    slot and null ids share one; each row gets a position of its own.  The map is kept
    under ``folder``: a later call edits the newest version, so that few documents move.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
                       slot_of(id_col, slots).alias("virtual_slot"))
    sizes = slot_sizes(rows, slots)
    return assign_shards(rows, sizes, next_map(sizes, shards, folder))
