"""Writers: the partitioned dataset, single-file reports and snapshots, the audit table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import schema
from blotter.config import fresh_work_path


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = schema.PARTITION_COLUMNS,
    mode: str = "overwrite",
    max_records_per_file: int = 5_000_000,
    dynamic: bool = False,
) -> None:
    """Write Parquet partitioned by ``partition_by``.

    Rows are clustered on the partition keys first, so each task writes few
    partition folders. The rebalance hint lets adaptive execution split a
    dominant key (one category holding a third of the rows) across tasks, and ``maxRecordsPerFile`` bounds the
    file size inside a large partition. ``dynamic`` overwrites only the
    partitions present in ``df``.
    """
    clustered = df.hint("rebalance", *partition_by)
    writer = clustered.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def _sql_literal(value) -> str:
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def clear_partitions(
    spark: SparkSession,
    path: str,
    declared: T.StructType,
    partition_by: Sequence[str],
    specs: Sequence[dict],
) -> None:
    """Empty the listed partitions of a Parquet dataset.

    A dynamic partition overwrite only replaces partitions that receive
    rows, so a partition whose every row was deleted or moved elsewhere
    would keep stale rows. Each such partition is overwritten with no rows
    through a static ``INSERT OVERWRITE ... PARTITION`` on an external table
    over ``path``; dropping that table afterwards leaves the files alone.
    """
    if not specs:
        return
    name = f"blotter_store_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION {_sql_literal(path)}")
    try:
        nothing = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in declared.fields
            if f.name not in partition_by
        )
        for spec in specs:
            target = ", ".join(f"`{c}` = {_sql_literal(spec[c]) if spec[c] not in (None, '') else 'NULL'}" for c in partition_by)
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({target}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


REJECTS_SCHEMA = "id bigint, updated_on timestamp, date string, reason string"


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Overwrite the quarantine table of rejected raw rows, partitioned by reason."""
    rejects.write.mode("overwrite").partitionBy("reason").parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(path).select("id", "updated_on", "date", "reason")


def read_stored_incidents(spark: SparkSession, path: str, declared: T.StructType = schema.STORED_CLEAN) -> DataFrame:
    """Read the stored clean dataset back with its declared schema.

    Declaring the schema keeps partition values as written: ``year`` int and
    ``primary_type`` text with leading zeros and spaces intact, since
    partition type inference is off for declared partition columns.
    """
    stored = spark.read.schema(declared).parquet(path)
    if "primary_type" not in stored.columns:
        return stored
    # Folder names cannot tell empty text from null, and clean incidents have no null category.
    return stored.withColumn("primary_type", F.coalesce("primary_type", F.lit("")))


def write_report_csv(df: DataFrame, path: str, order_by: Sequence | None = None) -> None:
    """Overwrite a small report as one CSV file with a header, rows in ``order_by`` order.

    Only for reports whose size is bounded by groups (years, categories,
    models), never for row-level tables: the rows meet in one task, which
    also sorts them, so no range-partitioning pass is needed.
    """
    single = df.coalesce(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    (
        single
        .write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


SNAPSHOT_OPTIONS = {
    "header": True, "timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False, "nullValue": "", "emptyValue": "",
}


def write_full_snapshot_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV snapshot of every row, one file with a header per task."""
    df.write.mode("overwrite").options(**SNAPSHOT_OPTIONS).csv(path)


def nth_row(df: DataFrame, order_by: Sequence[str], n: int) -> Row | None:
    """The ``order_by`` values of the ``n``-th row (from 1) in that order, nulls first; None if there are fewer rows.

    The keys are dealt into ranges and stored. Counts of the ranges tell which one holds the row,
    so no task sorts more than one range.
    """
    path = fresh_work_path(df.sparkSession, "ranges")
    keys = df.select(*order_by)
    keys.repartitionByRange(*order_by).select(F.struct(*order_by).alias("key"), F.spark_partition_id().alias("range")).write.parquet(path)
    ranges = df.sparkSession.read.parquet(path)
    before = 0
    for found in ranges.groupBy("range").count().orderBy("range").collect():
        if before + found["count"] >= n:
            return ranges.where(F.col("range") == found["range"]).orderBy("key").offset(n - before - 1).first()["key"]
        before += found["count"]
    return None


def write_snapshot_csv(df: DataFrame, path: str, order_by: Sequence[str], n: int) -> DataFrame:
    """Overwrite a CSV snapshot of the first ``n`` rows in ``order_by`` order, as one file.

    Rows behind the ``n``-th are dropped where they are read, so the task that writes the file gets
    about ``n`` rows in all, whatever the number of tasks before it. ``df`` is read twice: pass a
    stored table. Timestamps print as ``yyyy-MM-dd HH:mm:ss``; nulls print as empty fields.
    """
    last = nth_row(df, order_by, n) if n > 0 else None
    if last is not None:
        end = F.struct(*(F.lit(last[c]).cast(df.schema[c].dataType).alias(c) for c in order_by))
        df = df.where(F.struct(*order_by) <= end)
    top = df.orderBy(*order_by).limit(n)
    top.coalesce(1).write.mode("overwrite").options(**SNAPSHOT_OPTIONS).csv(path)
    return top


def append_audit_rows(spark: SparkSession, path: str, rows: Sequence[dict]) -> DataFrame:
    """Append stage records to the run audit table (Parquet, partitioned by run).

    Rows hold ``run_id, step, status, source, row_count, details, ts``.
    Appending never rewrites earlier runs.
    """
    records = [tuple(r.get(f.name) for f in schema.RUN_AUDIT.fields) for r in rows]
    frame = spark.createDataFrame(records, schema.RUN_AUDIT)
    frame.coalesce(1).write.mode("append").partitionBy("run_id").parquet(path)
    return frame
