"""Ingest-and-store jobs and the queries that read the stored clean dataset.

The stored dataset is Parquet partitioned by ``year`` then ``primary_type``.
Reads declare its schema, so partition values keep their text (leading
zeros, inner and trailing spaces) and filters on the partition columns
prune whole folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schema
from blotter.config import fresh_work_path, raise_unless_missing, work_path
from blotter.functions.text import hide_paths
from blotter.operators.cleaning import clean_incidents, incident_rejects
from blotter.operators.merge import MERGED_COLUMNS, merge_counts, resolve_updates
from blotter.operators.profile import count_by, mean_label_by
from blotter.operators.trends import trend_order, trend_report
from blotter.plans.inputs import PARSED_TIME_SQL, crime_families, shared_store, store_clean, stored_incidents, with_clean
from blotter.sources import (
    append_audit_rows,
    clear_partitions,
    conform,
    land_csv_exports,
    normalize_columns,
    read_first_available,
    read_stored_incidents,
    read_table,
    require_columns,
    table_path,
    write_partitioned,
    write_full_snapshot_csv,
    write_report_csv,
    write_snapshot_csv,
)
from blotter.sources.sinks import write_rejects

CLEAN_OUTPUT = schema.CLEAN_COLUMNS
SNAPSHOT_ROWS = 500_000
SNAPSHOT_COLUMNS = ["id", "date", "primary_type", "arrest", "domestic", "district", "beat"]


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


class StageLog:
    """Collects one audit row per stage and appends them to the audit table."""

    def __init__(self, spark: SparkSession, table: str, run_id: str | None = None):
        self.spark, self.table = spark, table
        self.run_id = run_id or uuid.uuid4().hex[:16]
        self.rows: list[dict] = []

    def add(self, step: str, status: str, source: str, row_count: int | None = None, details: str = "") -> None:
        """Note a stage; local paths in ``details`` are hidden before anything is stored."""
        self.rows.append(
            {"run_id": self.run_id, "step": step, "status": status, "source": source,
             "row_count": row_count, "details": hide_paths(details), "ts": _now()}
        )

    def flush(self) -> None:
        if self.rows:
            append_audit_rows(self.spark, self.table, self.rows)
            self.rows = []


def ingest_clean_store(
    spark: SparkSession,
    sources: Sequence[str],
    store_path: str,
    snapshot_path: str | None = None,
    audit_table: str | None = None,
    fmt: str = "parquet",
    log: StageLog | None = None,
    quarantine_path: str | None = None,
    fallback: DataFrame | None = None,
) -> DataFrame:
    """Read the first readable source, validate, clean, store and snapshot; log every stage.

    The source's own column names are normalised (trimmed, lower-cased,
    collisions rejected) and checked for the required columns before the
    declared incident schema is applied, so a missing column fails with
    its name instead of silently reading as nulls. CSV exports are landed
    beside the store first, without rows that do not fit (``land_csv_exports``).

    When no source is readable the job fails, unless the caller passes
    ``fallback`` rows to use instead; that stage is then logged with status
    ``fallback`` and the error text.

    Row counts for the audit are counts of the source and of the stored
    dataset; on Parquet both are answered from file footers. A failing
    stage appends a ``failed`` row before the error propagates.
    """
    log = log or StageLog(spark, audit_table or work_path(spark, "audit", "runs"))
    step = "ingestion"
    try:
        status, note = "success", ""
        try:
            raw, used = read_first_available(spark, sources, "text" if fmt == "csv" else fmt)
            if fmt == "csv":
                raw, unusable = land_csv_exports(spark, used, f"{store_path}-landed")
                note = f"quarantined={unusable.count()}"
        except FileNotFoundError as missing:
            if fallback is None:
                raise
            raw, used, status, note = fallback, "fallback rows", "fallback", str(missing)
        raw = conform(require_columns(normalize_columns(raw)), schema.INCIDENTS)
        step = "storage"
        write_partitioned(clean_incidents(raw), store_path)
        result = read_stored_incidents(spark, store_path)
        stored_rows = result.count()
        log.add("ingestion", status, used, raw.count(), note)
        log.add("storage", "success", store_path, stored_rows)
        if quarantine_path:
            step = "quarantine"
            write_rejects(incident_rejects(raw), quarantine_path)
            log.add("quarantine", "success", quarantine_path, spark.read.parquet(quarantine_path).count())
        if snapshot_path:
            step = "snapshot"
            write_full_snapshot_csv(result, snapshot_path)
            log.add("snapshot", "success", snapshot_path, stored_rows)
        return result
    except Exception as exc:
        log.add(step, "failed", ",".join(sources), None, str(exc))
        raise
    finally:
        log.flush()


def load_csv_exports(spark: SparkSession, location: str, landing: str | None = None, audit_table: str | None = None) -> DataFrame:
    """Load the CSV files of the incident feed at ``location``; return the typed rows, repeats included.

    Rows that do not fit are set aside with file and reason. The audit row of the load names the
    source and has the numbers of loaded and of quarantined rows.
    """
    usable, unusable = land_csv_exports(spark, location, landing or fresh_work_path(spark, "csv-exports"))
    log = StageLog(spark, audit_table or work_path(spark, "audit", "runs"))
    log.add("csv load", "success", location, usable.count(), f"quarantined={unusable.count()}")
    log.flush()
    return usable


def clean_and_store_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw feed, store it partitioned by year and category, snapshot it; read the store back."""
    store = fresh_work_path(spark, "incidents-clean")
    stored = ingest_clean_store(
        spark, [table_path(tables_dir, "incidents")], store, snapshot_path=store + "-snapshot"
    )
    return stored.select(*CLEAN_OUTPUT)


def csv_snapshot(spark: SparkSession, tables_dir: str, n: int = SNAPSHOT_ROWS) -> DataFrame:
    """The ``n`` clean rows with the smallest id (as text), written as one CSV and read back as text."""
    path = fresh_work_path(spark, "incidents-snapshot")
    columns = [*schema.CLEAN_COLUMNS, "updated_on"]
    write_snapshot_csv(stored_incidents(spark, tables_dir).select(*columns), path, ["id"], n)
    text_schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.schema(text_schema).option("header", True).csv(path).select(*SNAPSHOT_COLUMNS)


def partition_pruned_scan(
    spark: SparkSession, tables_dir: str, year: int = 2025, primary_type: str = "BATTERY"
) -> DataFrame:
    """Rows of one year and one exact category text, reading only that partition's files."""
    stored = read_stored_incidents(spark, shared_store(spark, tables_dir))
    return stored.filter((F.col("year") == F.lit(year)) & (F.col("primary_type") == F.lit(primary_type))).select(
        "id", "date_ts", "year", "primary_type", "district", "arrest_label"
    )


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clean incidents per year (a metadata-light scan of the partition column)."""
    return count_by(read_stored_incidents(spark, shared_store(spark, tables_dir)), "year")


def count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored clean incidents per exact category text."""
    return count_by(read_stored_incidents(spark, shared_store(spark, tables_dir)), "primary_type")


def arrest_rate_by_year_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean arrest label per (year, category) of the stored dataset."""
    return mean_label_by(read_stored_incidents(spark, shared_store(spark, tables_dir)), "year", "primary_type")


TOMBSTONE_SCHEMA = "id string, updated_on timestamp"


def ensure_store(spark: SparkSession, store_path: str) -> None:
    """Create an empty stored dataset at ``store_path`` unless one is readable there."""
    try:
        read_stored_incidents(spark, store_path)
    except AnalysisException as error:
        raise_unless_missing(error)
        spark.createDataFrame([], schema.STORED_CLEAN).write.mode("append").parquet(store_path)


def _rewrite_partitions(spark, store_path, stored, parts, affected, changed, winners) -> None:
    """Replace the affected partitions' content with untouched rows plus winners; empty the rest."""
    prune = F.col("year").isin(sorted({r["year"] for r in affected})) & F.col("primary_type").isin(
        sorted({r["primary_type"] for r in affected})
    )
    kept = (
        stored.filter(prune)
        .join(F.broadcast(parts), schema.PARTITION_COLUMNS, "left_semi")
        .join(changed.select("id"), "id", "left_anti")
    )
    staged_path = fresh_work_path(spark, "merge-staging")
    write_partitioned(kept.select(*MERGED_COLUMNS).unionByName(winners), staged_path)
    staged = read_stored_incidents(spark, staged_path)
    write_partitioned(staged, store_path, mode="overwrite", dynamic=True)
    emptied = parts.join(staged.select(*schema.PARTITION_COLUMNS).distinct(), schema.PARTITION_COLUMNS, "left_anti")
    clear_partitions(
        spark, store_path, schema.STORED_CLEAN, schema.PARTITION_COLUMNS, [r.asDict() for r in emptied.collect()]
    )


def apply_updates(
    spark: SparkSession,
    store_path: str,
    updates: DataFrame,
    audit_table: str | None = None,
    tombstones: str | None = None,
    changes: str | None = None,
) -> dict:
    """Merge a batch of corrections into the stored dataset, rewriting only affected partitions.

    1. Stored rows of corrected ids are found with a semi-join (the planner
       adds a runtime Bloom filter on the update ids to skip most rows).
    2. Winners are resolved per id (``resolve_updates``).
    3. The affected partitions are those holding a stored row of an id that
       changes and those receiving its new row; stale, repeated and identical
       updates change nothing and rewrite nothing. Their new content,
       untouched rows plus winners, is staged under the shared folder so the
       store is never read and overwritten by the same job, then written
       back with dynamic partition overwrite.
       Only the affected partitions' folders are scanned: their (bounded)
       list becomes partition filters on the read.
    4. Affected partitions left with no rows (their ids all deleted or
       moved) are emptied; their list is bounded by the affected partitions.

    With ``tombstones``, winning deletes are also recorded there and earlier
    deletes of the batch's ids compete again, so batches applied in any
    order, or applied twice, give the same table.
    With ``changes``, the table there gets what the merge adds to the count and
    the arrests of each year and category, less what it takes away.
    Returns the counts of inserted, updated and deleted ids and records them
    in the audit table.
    """
    stored = read_stored_incidents(spark, store_path)
    ids = updates.select(F.col("id").cast("string").alias("id")).distinct()
    if tombstones is not None:
        try:
            earlier = spark.read.schema(TOMBSTONE_SCHEMA).parquet(tombstones).join(ids, "id", "left_semi")
            updates = updates.select("id", "updated_on", "op", *schema.REQUIRED_INCIDENT_COLUMNS[1:]).unionByName(
                earlier.select(
                    F.col("id").cast("long").alias("id"), "updated_on", F.lit("delete").alias("op"),
                    *[F.lit(None).cast("string").alias(c) for c in schema.REQUIRED_INCIDENT_COLUMNS[1:]],
                )
            )
        except AnalysisException as error:
            raise_unless_missing(error)
    touched = stored.join(ids, "id", "left_semi")
    resolved = resolve_updates(touched.select(*MERGED_COLUMNS), updates).checkpoint()
    counts = merge_counts(resolved).first().asDict()
    if tombstones is not None:
        resolved.filter(F.col("_delete")).select("id", "updated_on").write.mode("append").parquet(tombstones)

    changed = resolved.filter(F.col("_action").isin("insert", "update", "delete"))
    winners = changed.filter(~F.col("_delete")).select(*MERGED_COLUMNS)
    parts = (
        touched.join(changed.select("id"), "id", "left_semi").select(*schema.PARTITION_COLUMNS)
        .unionByName(winners.select(*schema.PARTITION_COLUMNS))
        .distinct()
        .checkpoint()
    )
    if changes is not None:
        replaced = touched.join(changed.select("id"), "id", "left_semi")
        signed = replaced.withColumn("sign", F.lit(-1)).unionByName(winners.withColumn("sign", F.lit(1)), allowMissingColumns=True)
        signed.groupBy(*schema.PARTITION_COLUMNS).agg(
            F.sum("sign").alias("count_change"), F.sum(F.when(F.col("arrest_label") == 1.0, F.col("sign")).otherwise(0)).alias("arrests_change")
        ).write.parquet(changes)
    affected = parts.collect()  # one row per affected partition: bounded by the store's partition count
    if affected:
        _rewrite_partitions(spark, store_path, stored, parts, affected, changed, winners)

    log = StageLog(spark, audit_table or work_path(spark, "audit", "runs"))
    log.add("merge", "success", store_path, counts["inserted"] + counts["updated"] + counts["deleted"],
            f"inserted={counts['inserted']} updated={counts['updated']} deleted={counts['deleted']}")
    log.flush()
    return counts


def merge_incident_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean incidents, upsert the correction feed into the store, and read it back."""
    store = store_clean(spark, tables_dir)
    apply_updates(spark, store, read_table(spark, tables_dir, "incident_updates"))
    return read_stored_incidents(spark, store).select(*MERGED_COLUMNS)


def restate_report(
    spark: SparkSession, store_path: str, updates: DataFrame, families: DataFrame, reports: str, audit_table: str | None = None
) -> DataFrame:
    """Merge corrections into the store, publish its trend report anew, and list the yearly figures that changed.

    The figures before the merge follow from those after it and the merge's own changes, so the
    stored incidents are counted once. Writes ``trend`` and ``changed-figures`` under ``reports``, each
    as one CSV, and an audit row with the number of changed figures.
    """
    changes = fresh_work_path(spark, "figure-changes")
    apply_updates(spark, store_path, updates, audit_table, changes=changes)
    stored, keys = read_stored_incidents(spark, store_path), schema.PARTITION_COLUMNS
    now = stored.groupBy(*keys).agg(F.count("*").alias("new_count"), F.count_if(F.col("arrest_label") == 1.0).alias("new_arrests"))
    changed = spark.read.parquet(changes).where("count_change != 0 OR arrests_change != 0").join(now, keys, "left").fillna(0, ["new_count", "new_arrests"])
    changed = changed.select(
        *keys, (F.col("new_count") - F.col("count_change")).alias("old_count"), "new_count",
        (F.col("new_arrests") - F.col("arrests_change")).alias("old_arrests"), "new_arrests",
    ).checkpoint()
    write_report_csv(trend_report(stored, families).checkpoint(), f"{reports}/trend", trend_order())
    write_report_csv(changed, f"{reports}/changed-figures", keys)
    log = StageLog(spark, audit_table or work_path(spark, "audit", "runs"))
    log.add("restatement", "success", reports, changed.count(), "changed yearly category figures")
    log.flush()
    return changed


def restate_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly category figures that the correction feed changes, published with the corrected trend report."""
    updates = read_table(spark, tables_dir, "incident_updates")
    reports = fresh_work_path(spark, "restated-reports")
    return restate_report(spark, store_clean(spark, tables_dir), updates, crime_families(spark, tables_dir), reports)


COUNT_BY_YEAR_SQL = with_clean("SELECT year, count(*) AS count FROM clean GROUP BY year")
COUNT_BY_CATEGORY_SQL = with_clean("SELECT primary_type, count(*) AS count FROM clean GROUP BY primary_type")
ARREST_RATE_BY_YEAR_CATEGORY_SQL = with_clean(
    "SELECT year, primary_type, avg(arrest_label) AS avg_arrest_label FROM clean GROUP BY year, primary_type"
)
CLEAN_AND_STORE_INCIDENTS_SQL = with_clean(
    "SELECT id, date, primary_type, arrest, domestic, district, beat, date_ts, year, month, hour, arrest_label,"
    " domestic_int FROM clean"
)
PARTITION_PRUNED_SCAN_SQL = with_clean(
    "SELECT id, date_ts, year, primary_type, district, arrest_label FROM clean"
    " WHERE year = 2025 AND primary_type = 'BATTERY'"
)
CSV_SNAPSHOT_SQL = with_clean(
    f"SELECT id, date, primary_type, arrest, domestic, NULLIF(district, '') AS district, NULLIF(beat, '') AS beat"
    f" FROM clean ORDER BY id LIMIT {SNAPSHOT_ROWS}"
)

MERGE_INCIDENT_UPDATES_SQL = with_clean("""
, upd AS (SELECT DISTINCT * FROM incident_updates),
parsed_upd AS (
  SELECT CAST(id AS VARCHAR) AS id, date, primary_type, arrest, domestic, district, beat, date_ts,
         CAST(year(date_ts) AS INTEGER) AS year, CAST(month(date_ts) AS INTEGER) AS month,
         CAST(hour(date_ts) AS INTEGER) AS hour,
         CASE WHEN lower(arrest) = 'true' THEN 1.0 ELSE 0.0 END::DOUBLE AS arrest_label,
         CASE WHEN lower(domestic) = 'true' THEN 1 ELSE 0 END::INTEGER AS domestic_int,
         timezone('UTC', updated_on) AS updated_on, op
  FROM (SELECT *, CAST(""" + PARSED_TIME_SQL + """ AS TIMESTAMP) AS date_ts FROM upd) AS u
),
cand AS (
  SELECT *, 0 AS kind, FALSE AS is_delete FROM clean
  UNION ALL
  SELECT id, date, primary_type, arrest, domestic, district, beat, date_ts, year, month, hour, arrest_label,
         domestic_int, updated_on, 1, FALSE FROM parsed_upd
  WHERE op = 'upsert' AND date_ts IS NOT NULL AND primary_type IS NOT NULL AND district IS NOT NULL
    AND beat IS NOT NULL
  UNION ALL
  SELECT id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, updated_on, 1, TRUE
  FROM parsed_upd WHERE op = 'delete'
)
SELECT id, date, primary_type, arrest, domestic, district, beat, date_ts, year, month, hour, arrest_label,
       domestic_int, updated_on
FROM cand
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC, kind DESC) = 1 AND NOT is_delete
""")

RESTATE_TREND_REPORT_SQL = with_clean(f"""
, old AS (SELECT year, primary_type, count(*) AS n, count(*) FILTER (WHERE arrest_label = 1.0) AS arrests FROM clean GROUP BY ALL),
new AS (SELECT year, primary_type, count(*) AS n, count(*) FILTER (WHERE arrest_label = 1.0) AS arrests
        FROM ({MERGE_INCIDENT_UPDATES_SQL}) AS merged GROUP BY ALL)
SELECT year, primary_type, COALESCE(old.n, 0) AS old_count, COALESCE(new.n, 0) AS new_count,
       COALESCE(old.arrests, 0) AS old_arrests, COALESCE(new.arrests, 0) AS new_arrests
FROM old FULL JOIN new USING (year, primary_type)
WHERE old.n IS DISTINCT FROM new.n OR old.arrests IS DISTINCT FROM new.arrests
""")
