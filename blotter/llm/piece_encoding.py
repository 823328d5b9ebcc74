"""SentencePiece encoding and decoding of texts of any length.

Encoding finds the pieces with the largest total score. A giant text is cut into chunks. A chunk's
transfer matrix holds, for every way in which pieces may reach over its two borders, the best total
in between; such matrices combine associatively in the max-plus algebra. Tasks compute the matrices
chunk by chunk and combine them in groups, then the groups. That settles the borders between groups,
those inside each group, and every chunk is then encoded on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.shingles import slices
from blotter.llm.storage import stored, task_count

#: Characters of a chunk.
CHUNK = 32768
#: Chunks whose matrices are combined in one place. The longest text that Spark holds has as many groups.
GROUP = 256
#: What a character that is no piece costs below the worst piece; it is encoded as bytes.
UNKNOWN_COST = 10.0


class Pieces:
    """A SentencePiece vocabulary, its scores read as log-probabilities of a unigram model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.normalizer_spec.add_dummy_prefix = False
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        normal = [x for x in model.pieces if x.type == x.NORMAL]
        self.scores = {x.piece.replace("▁", " "): x.score for x in normal}
        self.unknown = min(self.scores.values()) - UNKNOWN_COST
        #: Characters of the longest piece; a piece reaches at most one less over a border.
        self.longest = max(map(len, self.scores))

    def totals(self, text: str, start: int = 0) -> np.ndarray:
        """The best total score from ``start`` to every later position of ``text``."""
        best = np.full(len(text) + 1, -np.inf)
        best[start] = 0
        for i in range(start, len(text)):
            if best[i] > -np.inf:
                for n in range(1, min(self.longest, len(text) - i) + 1):
                    score = self.scores.get(text[i : i + n], self.unknown if n == 1 else None)
                    if score is not None and best[i] + score > best[i + n]:
                        best[i + n] = best[i] + score
        return best

    def transfer(self, text: str, length: int) -> np.ndarray:
        """Best totals of a chunk of ``length`` characters, which ``text`` continues past its end.

        Row i: i characters at the start belong to the chunk before; column j: the last piece takes
        j characters of the chunk after. No piece holds a space after another character, so before
        a space all ways meet, and only the two ends of the chunk need a search.
        """
        states = self.longest
        meets = [i for i in range(states, length - 1) if text[i] == " " and text[i - 1] != " "] if length > states else []
        after = min(states, len(text) - length + 1)
        matrix = np.full((states, states), -np.inf)
        first, last = (meets[0], meets[-1]) if meets else (None, 0)
        ends = self.totals(text[last:])[length - last :][:after] if meets else None
        for i in range(min(states, length + 1)):
            if meets:
                matrix[i, :after] = self.totals(text[:first], i)[first] + ends
            else:
                matrix[i, :after] = self.totals(text, i)[length : length + after]
        return matrix


@lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    """The vocabulary of a file, loaded once per worker."""
    return Pieces(path)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The transfer matrix of two neighbouring stretches of text (max-plus product)."""
    return (left[:, :, None] + right[None]).max(axis=1)


def border_states(matrices: list[np.ndarray], enter: int = 0, leave: int = 0) -> list[int]:
    """Characters that each chunk leaves to the chunk before it, from ``enter`` for the first to ``leave`` after the last."""
    ahead = [np.where(np.arange(len(matrices[0])) == enter, 0.0, -np.inf)]
    for matrix in matrices:
        ahead.append(combine(ahead[-1][None], matrix)[0])
    states = [leave]
    for before, matrix in zip(reversed(ahead[:-1]), reversed(matrices), strict=True):
        states.append(int((before + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def _matrices(table: pa.Table) -> list[np.ndarray]:
    found = [np.frombuffer(x) for x in table.column("matrix").to_pylist()]
    return [x.reshape(int(len(x) ** 0.5), -1) for x in found]


def _product(table: pa.Table) -> pa.Table:
    """One matrix for the neighbouring chunks of a group."""
    made = reduce(combine, _matrices(table.sort_by("part")))
    return pa.table({"row": table.column("row")[:1], "part": table.column("group")[:1], "matrix": pa.array([made.tobytes()])})


def _settle(table: pa.Table) -> pa.Table:
    """The borders of neighbouring stretches of text between two settled ones."""
    table = table.sort_by("part")
    states = border_states(_matrices(table), table.column("enter")[0].as_py(), table.column("leave")[0].as_py())
    return pa.table({"row": table.column("row"), "part": table.column("part"), "skip": pa.array(states[:-1], pa.int32()), "take": pa.array(states[1:], pa.int32())})


def _borders(chunks: DataFrame, group: int) -> DataFrame:
    """How many characters each chunk (``row``, ``part``, ``matrix``) leaves to the one before (``skip``) and takes from the next (``take``)."""
    chunks = chunks.select("row", "part", "matrix", F.floor(F.col("part") / group).cast("int").alias("group"))
    groups = chunks.groupBy("row", "group").applyInArrow(_product, "row long, part int, matrix binary")
    settled = "row long, part int, skip int, take int"
    ends = groups.select("*", F.lit(0).alias("enter"), F.lit(0).alias("leave")).groupBy("row").applyInArrow(_settle, settled)
    return chunks.join(ends.toDF("row", "group", "enter", "leave"), ["row", "group"]).groupBy("row", "group").applyInArrow(_settle, settled)


def _spelled(pieces: Pieces, ids: list[list[int]], parts: list[int]) -> list[str]:
    """What ids spell; the space before the first part of a text is taken off again."""
    return [text[part == 0 :] for text, part in zip(pieces.processor.decode(ids) if ids else [], parts, strict=True)]


def _encoded(pieces: Pieces, texts: list[str], doc_ids: pa.Array, parts: pa.Array, spell: bool) -> pa.RecordBatch:
    ids = pieces.processor.encode(texts, num_threads=1)
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    made = {"doc_id": doc_ids, "part": parts, "ids": pa.ListArray.from_arrays(ends, np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]))}
    if spell:
        made["text"] = pa.array(_spelled(pieces, ids, parts.to_pylist()), pa.string())
    return pa.RecordBatch.from_pydict(made)


def encode_pieces(docs: DataFrame, model: str, chunk: int = CHUNK, group: int = GROUP, spell: bool = False) -> DataFrame:
    """Piece ids of every row of ``docs`` (``doc_id`` long, ``text``), one row per chunk.

    ``model`` is the path of a SentencePiece file that every executor can read. Returns ``doc_id``,
    ``part`` from 0 and ``ids``, with ``spell`` also ``text``, what :func:`decode_pieces` makes of
    the ids. A text's ids are those of its parts in order. A null or empty text has one part without
    ids. Repeated rows are encoded as often as they occur; extra columns are ignored. A space goes
    before every text that isn't empty, as usual for such vocabularies.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= chunk)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                spaced = [x and " " + x for x in texts.to_pylist()]
                yield _encoded(_pieces(model), spaced, batch.column("doc_id").slice(start, len(texts)), pa.array(np.zeros(len(texts), np.int32)), spell)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = _pieces(model).longest - 1
        for batch in batches:
            for i in range(len(batch)):
                text = " " + batch.column("text")[i].as_py()
                starts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([batch.column("doc_id")[i].as_py()] * len(starts), pa.int64()),
                    "row": pa.array([batch.column("row")[i].as_py()] * len(starts), pa.int64()),
                    "part": pa.array(range(len(starts)), pa.int32()),
                    "length": pa.array([min(chunk, len(text) - x) for x in starts], pa.int32()),
                    "text": pa.array([text[x : x + chunk + reach] for x in starts]),
                })

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_pylist()
            made = [_pieces(model).transfer(text.as_py(), n).tobytes() for text, n in zip(batch.column("text"), lengths, strict=True)]
            yield batch.append_column("matrix", pa.array(made, pa.binary()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                own = batch.slice(start, len(texts))
                ends = zip(texts.to_pylist(), *(own.column(c).to_pylist() for c in ("length", "skip", "take")), strict=True)
                yield _encoded(_pieces(model), [t[s : n + e] for t, n, s, e in ends], own.column("doc_id"), own.column("part"), spell)

    giant = rows.where(F.length("text") > chunk).select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    cuts = "doc_id long, row long, part int, length int, text string"
    spread = giant.mapInArrow(cut, cuts).repartition(task_count(docs), "row", "part")
    chunks = stored(spread.mapInArrow(measure, f"{cuts}, matrix binary"), "text-chunks")
    schema = "doc_id long, part int, ids array<int>" + ", text string" * spell
    return short.mapInArrow(encode, schema).union(chunks.drop("matrix").join(_borders(chunks, group), ["row", "part"]).mapInArrow(finish, schema))


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``part``, ``ids``) with ``text``, what the part's ids spell.

    The space before the first part of a text is taken off again. Null ids give a null text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                own = batch.slice(start, 256)
                ids = own.column("ids").to_pylist()
                texts = _spelled(_pieces(model), [x or [] for x in ids], own.column("part").to_pylist())
                yield own.append_column("text", pa.array([None if x is None else text for x, text in zip(ids, texts, strict=True)], pa.string()))

    return encoded.select("doc_id", "part", "ids").mapInArrow(decode, "doc_id long, part int, ids array<int>, text string")
