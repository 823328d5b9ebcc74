"""Documents to training sequences: filter, remove near copies and repeats, replace personal data, pack.

``STAGES`` lists the steps in order. Each takes the session, the documents so far and the folder of
the tables; all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.jaccard_join import similar_documents
from blotter.llm.packing import pack_documents
from blotter.llm.passage_dedup import without_repeated_passages
from blotter.llm.queries import surrogate_key, vocabulary
from blotter.llm.storage import stored
from blotter.llm.surrogates import replace_personal_data
from blotter.llm.toxicity import score_toxicity
from blotter.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``doc_id`` is in ``ids``; rows without an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, character counts brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    scores = score_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, scores.where("score >= 0.5"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near copies."""
    return _without(docs, similar_documents(docs).where("component_id != doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    return _like(without_repeated_passages(docs).where("text IS NULL OR text != '' OR size(cut_passages) = 0"), docs)


def replace_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return _like(replace_personal_data(docs, surrogate_key(spark)), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into token sequences of power-of-two length."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each reads what the one before wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
