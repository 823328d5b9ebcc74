"""The operators with production settings, applied to whole tables of a folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.exact_search import exact_top_k
from blotter.llm.fingerprint_trees import near_copies
from blotter.llm.jaccard_join import similar_documents
from blotter.llm.merkle_manifest import digest_of, folded, merkle_manifest
from blotter.llm.packing import pack_documents
from blotter.llm.passage_dedup import without_repeated_passages
from blotter.llm.piece_encoding import encode_pieces
from blotter.llm.quality import score_quality
from blotter.llm.routed_search import approximate_neighbours
from blotter.llm.spelling_variants import LOSS, spelling_variants, word_counts
from blotter.llm.surrogates import replace_personal_data
from blotter.llm.toxicity import score_toxicity
from blotter.sources.tables import read_table


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: str = "doc_id"):
    """The fifth of all documents whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), labels)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by similar sets of five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences, with a checksum of the tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages cut out that an earlier document holds."""
    return without_repeated_passages(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "cut_passages")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return replace_personal_data(read_table(spark, tables_dir, "documents"), surrogate_key(spark)).select("doc_id", "text", "replaced")


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates are drawn with, from the session setting ``spark.blotter.surrogateKey``.

    Where it is unset, a random one is drawn and kept for the rest of the session.
    """
    name = "spark.blotter.surrogateKey"
    if not spark.conf.get(name, None):
        spark.conf.set(name, secrets.token_hex(16))
    return spark.conf.get(name)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, in 1/256 steps."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty near vectors of every twentieth vector, found by learned partitions."""
    return approximate_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    scored = score_quality(read_table(spark, tables_dir, "documents"), labels, ["lang", "source", "n_chars"])
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).alias("keep"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece counts and checksums of every document's ids and of the text they decode to, per part."""
    model = vocabulary("piece_bpe_32k.model")
    decoded = encode_pieces(read_table(spark, tables_dir, "documents"), model, spell=True)
    return decoded.select("doc_id", "part", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), F.length("text").alias("n_chars"), F.crc32("text").alias("text_crc32"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and its class of near copies."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest and proof of every document, checked against copies of which half lost their line ends."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", digest_of(*values, F.col("text")).alias("leaf"), digest_of(*values, text).alias("found"))
    proved = merkle_manifest(leaves).withColumn("folded_root", folded(F.col("found"), F.col("proof"), F.col("turns")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.col("proof").cast("binary"), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling; a few words lose a letter first."""
    return spelling_variants(word_counts(read_table(spark, tables_dir, "documents"), loss=LOSS))
