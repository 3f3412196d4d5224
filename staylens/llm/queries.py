"""Jobs over the stored document and vector tables, one function each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    bpe, filter_audit, jaccard_join, language_id, licenses, maxent, neighbours, packing, personal_data, quality,
    resampling, token_counts, toxicity)
from staylens.sources.tables import read_table


def word_vocabulary() -> str:
    """Path of the word-end vocabulary, under the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> Column:
    """Part of the rows that a doc_id belongs to, by the CRC-32 of its decimal text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded text, for every document."""
    return bpe.encode_texts(read_table(spark, root, "documents"), word_vocabulary())


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), word_vocabulary())


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled rows outside fold 0, which is held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    learnt = docs.select("doc_id", "text").filter(fold(5) != 0).join(labels, "doc_id")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(learnt))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document's set of five-word shingles, and its group by similarities of 0.75 and more."""
    return jaccard_join.similar_groups(read_table(spark, root, "documents"), size=5, similarity=0.75)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the rows outside fold 1, which is held out."""
    docs = read_table(spark, root, "documents")
    models = language_id.fit_language_models(docs.filter(fold(3) != 1))
    found = language_id.identify_languages(docs, models)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "rejected")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.find_licenses(read_table(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, and whether it passes the fixed rules and resembles its language and source."""
    return quality.judge_texts(read_table(spark, root, "documents"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a unigram model over a public vocabulary of pieces."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest stored vectors of every hundredth vector id."""
    return neighbours.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by format, a digest of their spans, and all spans."""
    return personal_data.report_spans(personal_data.find_personal_data(read_table(spark, root, "documents")))


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learnt from the rows outside fold 2, which is held out."""
    docs = read_table(spark, root, "documents")
    scored = maxent.score_texts(docs, maxent.fit_maxent(docs.filter(fold(7) != 2)))
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def draw_target_like(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and the rank of the twentieth part drawn."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source under every order of applying them."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
