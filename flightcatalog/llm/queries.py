"""Ready-made corpus jobs over a folder of input tables, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcatalog.llm import (
    blocks,
    clusters,
    language,
    licenses,
    lines,
    mixing,
    near_duplicates as duplicates,
    packing,
    pieces,
    pivots,
    repeats,
    search,
    sharding,
    token_links,
)
from flightcatalog.tables import load


def exact_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding."""
    weight = F.transform("embedding", lambda x, i: F.struct(i.alias("term"), F.floor(64 * x.cast("double")).alias("weight")))
    rows = (
        load(spark, folder, "embeddings")
        .filter(blocks.usable("embedding"))
        .select(F.col("vec_id").alias("id"), F.filter(weight, lambda e: e["weight"] != 0).alias("entries"))
        .select("id", F.col("entries.term").alias("terms"), F.col("entries.weight").alias("weights"))
    )
    return search.top_k(rows.filter("id % 20 = 0"), rows, k=20)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding."""
    rows = (
        load(spark, folder, "embeddings")
        .filter(blocks.usable("embedding") & F.exists("embedding", lambda x: x != 0))
        .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    )
    return pivots.nearest_vectors(rows.filter("id % 20 = 0"), rows, k=20)


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the labels is held out."""
    docs = load(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = language.learn_profiles(docs.filter(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.identify_languages(F.col("text"), profiles).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens."""
    docs = load(spark, folder, "documents")
    return packing.pack_documents(docs, packing.vocabulary_file()).drop("ids")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(load(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 24 shards."""
    shards = sharding.shard_documents(load(spark, folder, "documents"), shards=24)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes of every document, in training order."""
    plan = mixing.plan_mix(load(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", F.col("copies.position").alias("positions")
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicates.near_duplicate_groups(load(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat elsewhere."""
    rows = lines.deduplicate_lines(load(spark, folder, "documents"))
    return rows.select(
        "document.doc_id", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed"), "repeats", "document.text"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that start anywhere else."""
    cut = repeats.remove_repeats(load(spark, folder, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up over every document."""
    docs = load(spark, folder, "documents")
    return token_links.link_tokens(docs, packing.vocabulary_file(), pieces.piece_model())


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding of 64 components, in steps of 1/1024."""
    points = clusters.whole_vectors(load(spark, folder, "embeddings"), components=64, scale=1024)
    return clusters.cluster_vectors(points).select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"),
    )


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and what they decode to, as digests."""
    rows = pieces.encode_pieces(load(spark, folder, "documents"), pieces.piece_model())
    return rows.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
