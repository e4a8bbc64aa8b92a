"""Runnable jobs of this package: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text),
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding,
label) as ``<name>.parquet``. Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import quality_classifier, toxicity, warc
from starloom.llm.chat import format_conversations, summarize_conversations
from starloom.llm.decontamination import find_leaks
from starloom.llm.encoding import encode_documents
from starloom.llm.quality_rules import verdicts
from starloom.llm.secret_scan import scan_secrets
from starloom.llm.similarity_join import similarity_classes
from starloom.llm.token_archive import read_archive, write_archive
from starloom.llm.token_counts import count_tokens
from starloom.llm.vector_codes import encode_vectors, errors_by_label
from starloom.session import run_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document's label is kept from training: a hash of its id decides."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def token_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents as a token archive; report where each begins and a checksum of its ids."""
    path = run_folder(spark, "token-archive")
    write_archive(read_table(spark, source_dir, "documents"), path)
    return read_archive(spark, path).selectExpr(
        "doc_id", "start", "CAST(length(ids) DIV 4 AS BIGINT) AS n_tokens", "crc32(ids) AS ids_crc32")


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages, then look every page up through the capture index and read its record back."""
    root, pages = run_folder(spark, "web-archive"), read_table(spark, source_dir, "pages")
    warc.write_index(warc.write_archives(pages, root), root)
    return warc.look_up(pages, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return verdicts(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")


def format_and_read(messages: DataFrame) -> DataFrame:
    """Format conversations, store them, and summarize what is read back."""
    path = run_folder(messages.sparkSession, "conversations")
    format_conversations(messages).write.parquet(path)
    return summarize_conversations(messages.sparkSession.read.parquet(path))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it was found."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's component of documents that share 85 % of their four-word shingles."""
    return similarity_classes(read_table(spark, source_dir, "documents"), width=4, percent=85)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out third."""
    docs, out = read_table(spark, source_dir, "documents"), held_out(3, 1)
    model = quality_classifier.train(docs, read_table(spark, source_dir, "labels").where(~out))
    scored = quality_classifier.score_documents(docs.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", out.alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, from labels outside the held-out quarter."""
    docs, out = read_table(spark, source_dir, "documents"), held_out(4, 2)
    model = toxicity.train(docs, read_table(spark, source_dir, "labels").where(~out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", out.alias("held_out"), "score", F.expr("int(score >= 0.3)").alias("predicted"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of the ids and the decoded text."""
    encoded = encode_documents(read_table(spark, source_dir, "documents"), decode=True)
    return encoded.selectExpr("doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256",
                              "sha2(decoded, 256) AS decoded_sha256")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code of every usable vector, its error and its label's error, with a digest of the codebooks."""
    codes = encode_vectors(read_table(spark, source_dir, "embeddings"))
    return errors_by_label(codes.rows).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codes.codebooks.digest()).alias("codebooks_sha256"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of fixed forms, a digest of their places, and all spans as text."""
    def told(kept: str) -> str:
        return (f"array_join(transform(filter(spans, s -> {kept}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in ("assign", "access", "hex")]
    return scan_secrets(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id", *counts, f"sha2({told("s.kind <> 'guess'")}, 256) AS base_sha256", f"{told('true')} AS spans")
