"""Corpus jobs over the tables of an extract, with production parameters.

Each job is `name(spark, root)` and returns one row per document, piece or
vector. Texts and token ids are summarised by digests, so that two runs can
be compared without moving the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, line_dedup, ngram_join, packing, phrases, piece_counts, quality, sharding, suffix_dedup, suffix_tree_lm, url_rules, vector_dedup, whitening

SEQUENCE_TOKENS = 1024
SHARDS = 16
CONTEXT_TOKENS = 4096
FOLDS, HELD_OUT_FOLD = 7, 2
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    tokenizer = byte_bpe.default_tokenizer("byte_bpe_50k.json")
    encoded = byte_bpe.encode(documents(spark, root).select("doc_id", "text"), tokenizer).drop("text")
    decoded = byte_bpe.decode(encoded, tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    packed = packing.pack(documents(spark, root), byte_bpe.default_tokenizer("byte_bpe_50k.json"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, shards being near equal in bytes."""
    docs = documents(spark, root).select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return sharding.shard(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether it is good enough to train on."""
    judged = quality.judge(documents(spark, root).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether it exceeds one context."""
    docs = documents(spark, root).select("doc_id", "text")
    counted = piece_counts.add_token_counts(docs, byte_bpe.default_tokenizer("piece_bpe_32k.model"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return ngram_join.similar_documents(documents(spark, root))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The links and the group of near copies of every embedding vector."""
    return vector_dedup.near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that repeat earlier text are removed."""
    docs = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return suffix_dedup.remove_repeats(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with runs of lines that repeat earlier ones deleted."""
    return line_dedup.remove_repeated_lines(documents(spark, root)).select("doc_id", "text", "n_removed_lines")


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model finds every document; one in seven is held out of its training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD
    scored = suffix_tree_lm.score_texts(documents(spark, root), ~held_out)
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.collocations(documents(spark, root))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding vector along its table's first four principal components, whitened.

    A deviation beyond 64 bits is null here; the operator gives it in full.
    """
    whitened = whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
    deviation = F.expr("try_cast(deviation as long)").alias("deviation")
    return whitened.select("vec_id", "component", "n", deviation, "whitened", "explained", "identity_error")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page may be used, by the rules for its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
