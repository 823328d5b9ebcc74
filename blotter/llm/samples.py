"""Bounded samples of labelled texts, the only rows that models are fitted on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longer texts are left out of training samples, so that a sample's size is bounded in bytes.
LONGEST_TEXT = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> pa.Table:
    """At most ``per_class`` texts of either value of ``label`` (1 or 0), drawn by a hash of the id.

    Returns ``doc_id``, ``text`` and ``label``. The draw is the same in every run. Empty texts
    and texts of over ``LONGEST_TEXT`` characters are not drawn.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    texts = docs.where(F.length("text").between(1, LONGEST_TEXT)).select("doc_id", "text")
    ids = texts.select("doc_id").join(known, F.col("doc_id") == F.col("_id")).select("_id", "label").distinct()
    draw = [ids.where(F.col("label") == x).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for x in (0, 1)]
    drawn = draw[0].union(draw[1])
    return texts.join(F.broadcast(drawn), F.col("doc_id") == F.col("_id")).drop("_id").orderBy("doc_id", "text").toArrow()
