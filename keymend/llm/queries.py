"""The text operators applied to whole tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.block_labels import extract_articles
from keymend.llm.class_model import score_texts
from keymend.llm.fingerprints import fingerprint_edits
from keymend.llm.mixing import mixed_texts
from keymend.llm.near_duplicates import near_duplicates
from keymend.llm.neighbours import nearest_neighbours
from keymend.llm.pieces import encode
from keymend.llm.quality_rules import RULES, judge_measured, measure_texts
from keymend.llm.repeats import count_repeats
from keymend.llm.token_alignment import align, score_links
from keymend.llm.toxicity import in_fold, score_toxicity, train_on
from keymend.llm.url_rules import judge_urls
from keymend.llm.whitening import fit_whitening, to_whole_numbers, whiten
from keymend.operators.materialize import materialize, store

#: Hosts and paths whose pages are wanted or not.
URL_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, by source weights."""
    mixed = mixed_texts(_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, epochs=2.0)
    return mixed.select(mixed["id"].alias("doc_id"), "size", "source_size", "target", "taken")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, with their likeness."""
    return fingerprint_edits(_table(spark, folder, "documents"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learnt from three quarters of the labels."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_on(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def extract_page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(_table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts with at least 90% of their word triples in common."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, percent=90).withColumnRenamed("id", "doc_id")


def count_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur elsewhere are removed."""
    return count_repeats(_table(spark, folder, "documents"), length=400).withColumnRenamed("id", "doc_id")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its exact text.

    The model is in the folder TOKENIZER_DIR. A null text counts as empty.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = encode(docs, model_file, decoded_col="decoded")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", F.sha2("decoded", 256).alias("decoded_sha256"), exact.alias("exact"))


def score_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a language model learnt from six sevenths of them."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = score_texts(_table(spark, folder, "documents"), ~held_out).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, and whether its own text and those of its source are good enough to keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = materialize(measure_texts(docs).drop("text"))
    base_failed = F.expr(f"({RULES['few_words']}) or ({RULES['repeated_words']})")
    return judge_measured(measured, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        "kept", "host_blocked", "failed_rules")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 main directions of all different ones, each with variance 1."""
    vectors = to_whole_numbers(_table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    model = fit_whitening(vectors, "embedding", components=16)
    explained = spark.createDataFrame([(i + 1, float(e)) for i, e in enumerate(model.explained)], "component int, explained double")
    return whiten(vectors, model, "vec_id", "embedding").join(F.broadcast(explained), "component").select(  # one row for each component
        F.col("id").alias("vec_id"), "component", F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", "explained",
        F.lit(model.identity_error).alias("identity_error"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document.

    The files byte_bpe_50k.json and piece_bpe_32k.model are in the folder TOKENIZER_DIR.
    """
    files = [Path(os.environ["TOKENIZER_DIR"], name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align(_table(spark, folder, "documents").select("doc_id", "text"), *files).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = store(aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    return score_links(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
