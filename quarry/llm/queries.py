"""The operators of this package applied to whole tables, each a function (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, mixing, personal_data, secret_scan, spans, toxicity
from quarry.llm.decontamination import contaminated
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.near_vectors import near_vectors
from quarry.llm.packing import pack, token_pieces
from quarry.llm.ranked_search import search
from quarry.llm.repeated_text import remove_repeats
from quarry.llm.url_reputation import judge_urls
from quarry.sources.readers import read_table

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document; the digest covers the known forms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.character_ratios(secret_scan.labelled_tokens(docs)))
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id", *[spans.count(F.col("secrets"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(spans.listed(known, by_place=True), 256).alias("base_sha256"), spans.listed(F.col("secrets"), by_place=True).alias("spans"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from every document so that sources meet their weights."""
    docs = read_table(spark, data_dir, "documents")
    sized = mixing.cut_lineage(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix(sized).select("doc_id", "size", "source_size", "target", "taken")


def _held_out() -> Column:
    """A third of the documents, by a checksum of doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify(docs, language.fit(docs.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones outside the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    terms = toxicity.learn_terms(docs, labels.where(~_held_out()))
    return toxicity.score_toxicity(docs, terms).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document; the digest covers the known forms."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["rank"] < 4)
    return found.select(
        "doc_id", *[spans.count(F.col("spans"), k).alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(spans.listed(known, by_place=False), 256).alias("base_sha256"), spans.listed(F.col("spans"), by_place=False).alias("spans"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier in the corpus."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in as few sequences of 2048 as possible; the checksum covers the tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def documents_ranked_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rarity of the shared terms."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
