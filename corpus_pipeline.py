"""Turn stored documents into packed training sequences, one stage after another.

Texts in no known language go, then toxic ones; of each group of near copies
one text stays; personal data is masked; what remains is packed. Each stage
takes (spark, docs, root), where ``docs`` is what the stage before kept and
``root`` the folder of stored tables, and all but the last return the columns
of ``documents``. Results are written as Parquet between stages, so a lost
executor repeats work of one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import jaccard_join, language_id, packing, personal_data, toxicity
from staylens.llm.queries import fold, word_vocabulary
from staylens.session import scratch_path
from staylens.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts in no language that the documents' own labels teach."""
    return language_id.keep_languages(docs, language_id.fit_language_models(docs.filter(fold(3) != 1)))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that score as toxic, learnt from the labelled ones among them."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    learnt = docs.select("doc_id", "text").filter(fold(5) != 0).join(labels, "doc_id")
    return toxicity.keep_clean(docs, toxicity.fit_toxicity(learnt))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the text with the smallest doc_id of each group that similarities of 0.75 and more connect."""
    extra = jaccard_join.similar_groups(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in texts by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every text's tokens in sequences of 2048."""
    return packing.pack_documents(docs, word_vocabulary())


STAGES = [
    ("language identification", keep_languages),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared scratch folder and read again."""
    docs, name = read_table(spark, root, "documents"), uuid.uuid4().hex
    for step, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-{name}", str(step))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
