"""Prepares a folder of documents for training: judge, remove near copies, mask, pack.

Each stage reads the documents that the one before it kept. ``run`` writes every stage's
result to the shared checkpoint folder and returns the packed sequences. Decisions are carried
by a row number, so rows without a doc_id or with a repeated one are judged each by itself.
Its column takes a name that the documents don't use, is known by a mark in the schema, and stays with
every piece of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import near_duplicates, packing, personal_data, quality
from sessionflow.llm.common import kept_table, table


ROW_MARK = {"numbers_rows": True}
#: Whole texts go to Python so many at a time, as each task holds them there and in the executor.
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession) -> None:
    """Lets the session hand at most ``BATCH_ROWS`` rows at a time to Python.

    Spark reads this when a result is worked out, which a stage leaves to its caller, so it stays set.
    """
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))


def row_column(docs: DataFrame) -> str | None:
    """The column with the row numbers given by :func:`numbered`."""
    return next((field.name for field in docs.schema if field.metadata == ROW_MARK), None)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number that no other row has, and its column. They are written, so that every later read
    finds the same ones."""
    own = row_column(docs)
    if own is None:
        own, taken = "row_id", {name.lower() for name in docs.columns}
        while own in taken:
            own = f"_{own}"
        docs = kept_table(docs.withColumn(own, F.monotonically_increasing_id().alias(own, metadata=ROW_MARK)), "documents")
    return docs, own


def only(docs: DataFrame, row: str, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose number is in ``kept``.

    Row numbers run on within a partition, so the kept ones fit into bitmaps of a few bits a row. Spark can send these
    to all tasks where a table of numbers would make it shuffle and sort the texts.
    """
    numbers = kept.select(F.col(row).alias("number"))
    bitmaps = kept_table(numbers.groupBy(F.expr("bitmap_bucket_number(number)").alias("_bucket"))
                         .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(number))").alias("_bits")), "kept-rows")
    place = F.expr(f"bitmap_bit_position(`{row}`)")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_bucket", F.expr(f"bitmap_bucket_number(`{row}`)")).join(bitmaps, "_bucket")
            .where(F.getbit(byte, place % 8) == 1).select(*docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    short_batches(spark)
    docs, row = numbered(docs)
    judged = quality.judge(docs, table(spark, sf_dir, "labels"), id_col=row)
    return only(docs, row, judged.filter("kept").select(F.col("doc_id").alias(row)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    short_batches(spark)
    docs, row = numbered(docs)
    groups = near_duplicates.near_duplicates(docs, percent=80, id_col=row).select(F.col("doc_id").alias(row), "component_id")
    firsts = (groups.join(docs.select(row, "doc_id"), row).groupBy("component_id")
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")))
    return only(docs, row, firsts.select(f"first.{row}"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind."""
    short_batches(spark)
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens, with their ids and row number."""
    short_batches(spark)
    docs, row = numbered(docs)
    return packing.pack_documents(docs, with_ids=True, carried=(row,))


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each),
          ("personal_data", mask_personal), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    usual = spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            docs = kept_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return docs
