"""Named corpus queries: functions of (spark, folder with the tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm import byte_pairs, decontamination, language, licenses, mixing, near_duplicates, scoring, secrets, sharding, toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def id_remainder(modulus: int) -> Column:
    """crc32 of the document id as text, modulo; a null id counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def sha256_of(joined: Column) -> Column:
    return F.sha2(joined, 256)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 1, 2, 3 in turn."""
    docs = table(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    return mixing.plan_mix(docs, F.col("words"), shuffle_on=("doc_id", "words")).select(
        "doc_id", "size", "source_size", "target", "taken", "finish")


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in 24 shards with one mixture of sources and equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard(docs, 24, shuffle_on=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang", (id_remainder(5) == 0).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify(docs, model, keep=["doc_id", "held_out"])


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """What every document shares with the benchmark, and whether that is too much to train on."""
    found = decontamination.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256_of(F.array_join("items", ",")).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"), "spans")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", (id_remainder(4) == 2).alias("held_out"))
    labels = table(spark, root, "labels").where(id_remainder(4) != 2)
    model = toxicity.train(docs.where(~F.col("held_out")), labels)
    return toxicity.score(docs, model, keep=["doc_id", "held_out"])


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a model learned from six sevenths of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", (id_remainder(7) == 2).alias("held_out"))
    return scoring.score_texts(docs, docs.where(~F.col("held_out")), keep=["doc_id", "held_out"])


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets of known forms, and strings too random to be language."""
    found = secrets.find_secrets(table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.FORMS],
                        sha256_of(secrets.joined_spans(F.col("known"))).alias("base_sha256"),
                        secrets.joined_spans(F.array_sort(F.concat("known", "random"))).alias("spans"))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest id."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), keep=["doc_id"])


def license_spans(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document, with how much of each is there and where."""
    return licenses.find_licenses(table(spark, root, "documents"), keep=["doc_id"]).select(
        "doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids, and what they decode to, as checksums."""
    encoded = byte_pairs.encode_texts(table(spark, root, "documents"), keep=["doc_id"])
    return byte_pairs.decode_ids(encoded).select(
        "doc_id", "n_tokens", sha256_of(F.col("ids")).alias("ids_sha256"), sha256_of(F.col("decoded")).alias("decoded_sha256"))
