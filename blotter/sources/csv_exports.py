"""CSV exports read without losing or altering a value; rows that do not fit are set aside whole."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema

#: Quotes are doubled inside quoted fields, spaces belong to the value, and quoted fields may hold line breaks.
DIALECT = {"escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Columns added to the text of each row: where it stood, its raw text if it has too few or too many fields, and why.
_ORIGIN = ["file", "raw", "reason"]


def _field_count(raw: str) -> int:
    return len(next(csv.reader(io.StringIO(raw, newline="")), []))


def _order(header: list[str | None], file: str, names: Sequence[str], required: Sequence[str]) -> list[int | None]:
    """Where each of ``names`` stands in the file's header, matched by trimmed lower-case name."""
    found = [(x or "").strip().lower() for x in header]
    missing = [x for x in required if x not in found]
    if missing:
        raise ValueError(f"missing required columns: {missing} in {file}")
    twice = sorted({x for x in found if x and found.count(x) > 1})
    if twice:
        raise ValueError(f"column names collide once normalised: {twice} in {file}")
    return [found.index(x) if x in found else None for x in names]


def _by_name(names: Sequence[str], required: Sequence[str], width: int):
    """Rows with their fields in the order of ``names``.

    A file with line breaks inside fields cannot be split, so a task gets it from its header on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, order, size = None, [], 0
        for batch in batches:
            files = batch.column("file").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.append(True, files[1:] != files[:-1])) if len(files) else []
            for start, stop in zip(starts, np.append(starts[1:], len(files)), strict=True):
                rows = batch.slice(start, stop - start)
                if files[start] != current:
                    current, raw = files[start], rows.column("raw")[0].as_py()
                    header = [rows.column(i)[0].as_py() for i in range(width)]
                    size = _field_count(raw) if raw is not None else width
                    if size > width:
                        raise ValueError(f"{current} has {size} columns; pass columns={size}")
                    order, rows = _order(header[:size], current, names, required), rows.slice(1)
                raw = rows.column("raw").to_pylist()
                counts = [size if x is None else _field_count(x) for x in raw]
                reasons = [None if n == size else f"{n} fields instead of {size}" for n in counts]
                columns = [pa.nulls(len(rows), pa.string()) if i is None else rows.column(i) for i in order]
                yield pa.RecordBatch.from_arrays([*columns, rows.column("file"), pa.array(raw, pa.string()), pa.array(reasons, pa.string())], [*names, *_ORIGIN])

    return run


def read_csv_exports(
    spark: SparkSession,
    location: str,
    declared: T.StructType = schema.INCIDENTS,
    required: Sequence[str] = schema.REQUIRED_INCIDENT_COLUMNS,
    columns: int | None = None,
) -> DataFrame:
    """Every row of the CSV files at ``location`` with the declared columns, ``file``, ``record`` and ``reason``.

    Each file has a header of its own. Names are matched trimmed and in lower case, in any order;
    other columns are left out, and absent optional ones are null. A file without a required column
    fails the job with the names of all that are missing. An empty field is null, a quoted empty
    field is empty text. ``reason`` is null for rows that can be used; else a field does not
    fit its column's type or the number of fields is wrong, and ``record`` holds the row's text.
    ``columns`` is the number of columns of the widest file, by default the declared number.
    """
    width, names, empty = columns or len(declared), declared.names, uuid.uuid4().hex
    fields = ", ".join([f"c{i} string" for i in range(width)] + ["raw string"])
    # The reader tells quoted empty text from null only by a stand-in that no value can equal.
    reader = spark.read.schema(fields).options(**DIALECT, emptyValue=empty, columnNameOfCorruptRecord="raw", recursiveFileLookup=True)
    found = reader.csv(location).select("*", F.col("_metadata.file_path").alias("file"))
    texts = found.mapInArrow(_by_name(names, required, width), ", ".join(f"`{x}` string" for x in [*names, *_ORIGIN]))
    texts = texts.select(*[F.when(F.col(x) != empty, F.col(x)).when(F.col(x) == empty, "").alias(x) for x in names], *_ORIGIN)
    typed, reason = [], F.col("reason")
    for field in declared.fields:
        value = F.col(field.name).try_cast(field.dataType)
        typed.append(value.alias(field.name))
        wrong = value.isNull() & F.col(field.name).isNotNull()
        reason = F.coalesce(reason, F.when(wrong, F.lit(f"{field.name} is not {field.dataType.simpleString()}")))
    record = F.when(reason.isNotNull(), F.coalesce("raw", F.to_json(F.struct(*names))))
    return texts.select(*typed, "file", record.alias("record"), reason.alias("reason"))


def land_csv_exports(spark: SparkSession, location: str, landing: str, **options) -> tuple[DataFrame, DataFrame]:
    """Read the exports once into Parquet at ``landing``; return the usable rows and the quarantined ones.

    Takes the options of :func:`read_csv_exports`. The first table has the declared columns, the
    second ``file``, ``reason`` and ``record``.
    """
    rows = read_csv_exports(spark, location, **options).withColumn("usable", F.col("reason").isNull())
    rows.write.mode("overwrite").partitionBy("usable").parquet(landing)
    landed = spark.read.schema(rows.schema).parquet(landing)
    usable = landed.where("usable").drop("file", "record", "reason", "usable")
    return usable, landed.where("NOT usable").select("file", "reason", "record")
