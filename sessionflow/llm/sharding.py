"""Spreads documents over shards of nearly equal bytes through a fixed set of virtual slots.

A record's slot is a hash of its id and never changes. The slot-to-shard map is a
small table with a version: it is made from the bytes in each slot, and edited,
not remade, when data has grown or a shard is added, so most records stay where
they are. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


def virtual_slot(id_col: str, slots: int = SLOTS) -> Column:
    """Slot 0 to ``slots`` - 1 of a record; a null id has one too."""
    return F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(slots)).cast("int")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16,
             slots: int = SLOTS) -> DataFrame:
    """Per document: doc_id, size (UTF-8 bytes of the text, null: none, plus ``overhead``),
    text_crc32 (null text: that of an empty one) and v_slot. Other columns are not read."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(overhead)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        virtual_slot(id_col, slots).alias("v_slot"))


def slot_totals(sized: DataFrame) -> DataFrame:
    """Bytes and rows in each used slot: at most one row per slot, whatever the size of the data."""
    return sized.groupBy("v_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def edited_map(totals: DataFrame, shards: int, previous: DataFrame | None = None,
               slack: float = 0.001) -> DataFrame:
    """The next version of the slot map: (version, v_slot, shard, bytes, rows).

    Slots are taken from the largest to the smallest. A slot stays in its shard of
    ``previous`` while that shard holds no more than its equal part plus ``slack``;
    otherwise it goes to the shard with the fewest bytes so far. Without a previous
    map every slot is placed anew, as version 1. The fold runs over one row that
    holds at most the fixed number of slots.
    """
    if previous is None:
        known = totals.withColumns({"old": F.lit(None).cast("int"), "version": F.lit(1)})
    else:
        last = previous.agg((F.max("version") + 1).alias("version"))
        latest = previous.join(last, previous["version"] == last["version"] - 1, "left_semi")
        known = (totals.join(latest.select("v_slot", F.col("shard").alias("old")), "v_slot", "left")
                 .join(F.broadcast(last), F.lit(True), "left")
                 .withColumn("version", F.coalesce("version", F.lit(1))))
    ordered = known.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "v_slot", "old", "rows")), asc=False).alias("slots"),
        F.max("version").alias("version"), F.sum("bytes").alias("total"))
    fair = F.col("total") / shards * (1 + slack)

    def place(state: Column, slot: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        stays = slot["old"].isNotNull() & (slot["old"] < shards) & (
            F.get(state["loads"], slot["old"]) + slot["bytes"] <= fair)
        to = F.when(stays, slot["old"]).otherwise(least)
        return F.struct(
            F.transform(state["loads"], lambda load, i: load + F.when(i == to, slot["bytes"]).otherwise(F.lit(0)))
            .alias("loads"),
            F.concat(state["shards"], F.array(to)).alias("shards"))

    start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), shards).alias("loads"),
                     F.array().cast("array<int>").alias("shards"))
    placed = ordered.select("version", "slots", F.aggregate("slots", start, place)["shards"].alias("shards"))
    return (placed.select("version", F.explode(F.arrays_zip("slots", "shards")).alias("x"))
            .select("version", "x.slots.v_slot", F.col("x.shards").alias("shard"), "x.slots.bytes", "x.slots.rows"))


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Adds this version to the maps kept in ``folder``, a subfolder per version."""
    slot_map.write.partitionBy("version").mode("append").parquet(folder)


def read_maps(spark: SparkSession, folder: str) -> DataFrame:
    return (spark.read.schema("v_slot int, shard int, bytes bigint, rows bigint, version int").parquet(folder))


def assigned(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``sized`` with its shard and a gapless place in it (``slot``, from 0).

    A place is the number of rows in the shard's earlier slots plus the row's
    number in its own slot, so no task holds more than one slot at a time.
    """
    before = Window.partitionBy("shard").orderBy("v_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slot_map.select("v_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("v_slot").orderBy("doc_id", "size", "text_crc32")
    return (sized.withColumn("place", F.row_number().over(inside) - 1)
            .join(offsets, "v_slot")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("bigint").alias("slot"), "v_slot"))
