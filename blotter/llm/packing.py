"""Packing of documents into training sequences by power-of-two decomposition.

Each document's tokens are cut into pieces whose lengths are powers of two. Every piece is a
sequence of its own: no sequence crosses documents, none is padded, and sequences of equal length
form a bucket from which batches are drawn.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.shingles import slices

#: Longest sequence, a power of two.
LONGEST = 2048
#: Token id that ends every document.
END_ID = 1
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The one special token, which follows the ranks.
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(ranks: str):
    """The byte-level vocabulary of a rank file, loaded once per worker."""
    import tiktoken

    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str):
    """The same vocabulary in tokenizer-file form, which takes runs of white space of any length."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


def _encoder(ranks: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text. Very long runs of white space are too much for the fast way."""
    fast = partial(_encoding(ranks).encode_to_numpy, allowed_special="all")

    def encode(text: str) -> np.ndarray:
        try:
            return fast(text)
        except ValueError:
            return np.array(_tokenizer(ranks.removesuffix(".tiktoken") + ".json").encode(text, add_special_tokens=False).ids)

    return encode


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Whole sequences first, then the powers of two that make up the rest, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack_documents(docs: DataFrame, ranks: str, longest: int = LONGEST, end_id: int = END_ID) -> DataFrame:
    """Cut every row of ``docs`` (``doc_id`` long, ``text``) into token sequences of power-of-two length.

    ``ranks`` is the path of a byte-level vocabulary in rank-file form that every executor can read;
    the same vocabulary lies beside it with the ending ``.json``.
    Returns per sequence: ``doc_id``; ``start``, the document's tokens before it; ``length``;
    ``ids``, its tokens as little-endian unsigned 32-bit numbers; ``doc_tokens``, the document's
    tokens with the closing ``end_id``; ``sequence_id``, unique in the result; ``offset``, always 0.
    A null or empty text has the closing token alone. Repeated rows are packed as often as they
    occur, rows without ``doc_id`` keep it null, and extra columns are ignored.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks)
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                columns = [[], [], [], [], []]
                for doc_id, text in zip(batch.column("doc_id").slice(first, len(texts)).to_pylist(), texts.to_pylist(), strict=True):
                    ids = encode(text or "").astype("<u4").tobytes() + end
                    start, total = 0, len(ids) // 4
                    for length in piece_lengths(total, longest):
                        for column, x in zip(columns, (doc_id, start, length, ids[4 * start : 4 * (start + length)], total), strict=True):
                            column.append(x)
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
