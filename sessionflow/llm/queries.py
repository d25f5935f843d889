"""The corpus operators applied to whole tables of a folder: one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm import (byte_pairs, exact_top_k, greedy_counts, lexical_search, near_duplicates, nearest_vectors,
                             packing, personal_data, pseudo_likelihood, quality, sharding, vector_duplicates)
from sessionflow.llm.common import table
from sessionflow.storage import new_run_dir


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with a digest of the spans of the four main kinds."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How predictable each document's words are from their neighbours."""
    return pseudo_likelihood.pseudo_likelihood(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces in each document."""
    return greedy_counts.count_pieces(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of nearly equal bytes, under the first version of a saved slot map."""
    sized = sharding.measured(table(spark, data_dir, "documents"))
    folder = new_run_dir(spark, "slot-maps")
    sharding.save_map(sharding.edited_map(sharding.slot_totals(sized), shards), folder)
    placed = sharding.assigned(sized, sharding.read_maps(spark, folder).filter("version = 1"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "v_slot")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, by their text and their site."""
    return quality.judge(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def every(vectors: DataFrame, n: int) -> DataFrame:
    return vectors.filter(F.col("vec_id") % n == 0)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 nearest others found by the trees."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, every(vectors, 20))


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the 5 others with the largest whole-number inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return exact_top_k.exact_top_k(vectors, every(vectors, 50))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ids: Column = F.array_join(F.col("ids").cast("array<string>"), " ")
    both = byte_pairs.decode(byte_pairs.encode(table(spark, data_dir, "documents")))
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the 50 documents whose words match it best."""
    return lexical_search.ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's group of near copies within its label, and whether it is the one to keep."""
    return vector_duplicates.near_vectors(table(spark, data_dir, "embeddings"))
