"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, sha2

from airside.llm import bpe
from airside.llm.embedding_dedup import near_duplicate_vectors
from airside.llm.language_id import identify_languages, learn_languages
from airside.llm.lm_scoring import score_texts
from airside.llm.nearest_neighbours import build_index, search, tune_probes
from airside.llm.packing import pack
from airside.llm.quality import classify_quality, preference_pairs
from airside.llm.sharding import assign_shards
from airside.llm.simhash import near_duplicates
from airside.llm.tables import load
from airside.llm.url_filter import filter_urls, parse_rules

URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` is in ``fold``. Uses CRC-32 so other tools can reproduce the split."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of every hundredth ``vec_id``."""
    vectors = load(spark, data_dir, "embeddings")
    index = build_index(vectors)
    probes, recall = tune_probes(index, k)
    neighbours = search(index, vectors.filter(col("vec_id") % 100 == 0), probes, k)
    return neighbours.withColumnRenamed("distance", "score").withColumns(
        {
            "probes": lit(probes),
            "partitions": lit(index.router.partitions),
            "tuned_recall": lit(recall),
        }
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return SHA-256 digests of both results."""
    tokenizer = tokenizer or default_tokenizer()
    encoded = bpe.encode(load(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        bpe.id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = (
        load(spark, data_dir, "labels")
        .filter(~held_out)
        .join(docs, "doc_id", "left_semi")
    )
    predicted = col("accepted").cast("int").alias("predicted")
    scored = classify_quality(docs, preference_pairs(labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out 10% of it."""
    scored = score_texts(load(spark, data_dir, "documents"), train=~in_fold(0, 10))
    scored = scored.withColumn("trained", ~col("trained"))
    return scored.withColumnRenamed("trained", "held_out")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and alias URLs."""
    return filter_urls(load(spark, data_dir, "pages"), parse_rules(spark, URL_RULES))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints are within a Hamming distance of 3."""
    clusters = near_duplicates(load(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to size-balanced shards, keeping identical texts in the same shard."""
    return assign_shards(load(spark, data_dir, "documents"), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return a checksum for each segment."""
    segments = pack(
        load(spark, data_dir, "documents"), tokenizer or default_tokenizer()
    )
    return with_checksums(segments).drop("ids")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed segment's token ids so readers can verify them."""
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


JOBS = {
    job.__name__: job
    for job in (
        page_verdicts,
        document_quality,
        document_languages,
        document_likelihoods,
        near_duplicate_documents,
        near_duplicate_embeddings,
        nearest_vectors,
        token_digests,
        packed_documents,
        document_shards,
    )
}
