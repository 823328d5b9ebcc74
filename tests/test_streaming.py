"""Streaming jobs: several landed files, a re-delivered file and a restart give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter import schema
from blotter.operators.audit import run_audit
from blotter.operators.cleaning import clean_incidents, parse_incidents
from blotter.operators.merge import MERGED_COLUMNS, merge_updates
from blotter.operators.quality import quality_by_period
from blotter.plans import reports, streams
from blotter.plans.inputs import store_clean
from blotter.sources import read_stored_incidents, read_table
from blotter.streaming import audit, counts, incidents
from blotter.streaming.counts import without_near_repeats
from blotter.streaming.feeds import file_stream


def _land(df, folder, order, parts, start=0):
    """Write ``df`` as ``parts`` files into ``folder``, in ``order``; returns the file names."""
    ranked = df.withColumn("_bucket", F.ntile(parts).over(Window.orderBy(*order)))
    names = []
    for b in range(1, parts + 1):
        name = os.path.join(folder, f"part-{start + b:03d}")
        ranked.filter(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.parquet(name)
        names.append(name)
    return names


def _stream(spark, landing, declared):
    return file_stream(spark, landing + "/*", declared, max_files_per_trigger=1)


def _rows(df, cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_clean_stream_with_restart_and_redelivery(spark, tiny, scratch):
    raw = read_table(spark, tiny, "incidents")
    landing, store, ck = (os.path.join(scratch, n) for n in ("landing", "store", "ck"))
    os.makedirs(landing)
    first = raw.filter(F.col("ingested_at") < F.lit("2025-01-01"))
    rest = raw.filter(F.col("ingested_at") >= F.lit("2025-01-01"))
    _land(first, landing, ["ingested_at"], 2)
    incidents.keep_clean_table_current(spark, _stream(spark, landing, schema.INCIDENTS), store, ck)
    # Restart: the rest lands, plus a re-delivered copy of the first file.
    _land(rest, landing, ["ingested_at"], 2, start=2)
    _land(first, landing, ["ingested_at"], 1, start=10)
    incidents.keep_clean_table_current(spark, _stream(spark, landing, schema.INCIDENTS), store, ck)
    got = read_stored_incidents(spark, store).select(*schema.CLEAN_COLUMNS)
    want = clean_incidents(raw).select(*schema.CLEAN_COLUMNS)
    assert _rows(got, schema.CLEAN_COLUMNS) == _rows(want, schema.CLEAN_COLUMNS)


def test_correction_stream_in_any_order_matches_batch_merge(spark, tiny, scratch):
    updates = read_table(spark, tiny, "incident_updates")
    store = store_clean(spark, tiny, os.path.join(scratch, "store"))
    target = read_stored_incidents(spark, store).select(*MERGED_COLUMNS).checkpoint()
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Newest corrections land first, so older ones arrive after newer deletes.
    _land(updates, landing, [F.col("updated_on").desc()], 3)
    ck, tomb = os.path.join(scratch, "ck"), os.path.join(scratch, "tomb")
    incidents.apply_correction_stream(spark, _stream(spark, landing, schema.INCIDENT_UPDATES), store, tomb, ck)
    got = read_stored_incidents(spark, store).select(*MERGED_COLUMNS)
    want = merge_updates(target, updates)
    assert _rows(got, MERGED_COLUMNS) == _rows(want, MERGED_COLUMNS)


def test_audit_stream_appends_each_stage_once(spark, tiny, scratch):
    log = read_table(spark, tiny, "pipeline_log")
    landing, table, ck = (os.path.join(scratch, n) for n in ("landing", "audit", "ck"))
    os.makedirs(landing)
    _land(log, landing, ["run_id", "step"], 2)
    audit.append_audit_stream(spark, _stream(spark, landing, schema.PIPELINE_LOG), table, "/srv/incident-job", ck)
    _land(log, landing, ["run_id", "step"], 1, start=5)
    audit.append_audit_stream(spark, _stream(spark, landing, schema.PIPELINE_LOG), table, "/srv/incident-job", ck)
    got = spark.read.schema(schema.PIPELINE_LOG).parquet(table)
    cols = ["run_id", "step", "status", "source", "details", "ts"]
    assert _rows(got, cols) == _rows(run_audit(log, "/srv/incident-job"), cols)


def test_quality_and_daily_count_streams_match_batch(spark, tiny, scratch):
    raw = read_table(spark, tiny, "incidents")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(raw, landing, ["ingested_at"], 3)
    m, d, ck = (os.path.join(scratch, n) for n in ("measures", "distinct", "ck"))
    counts.maintain_quality_by_year(spark, _stream(spark, landing, schema.INCIDENTS), m, d, ck)
    again = raw.orderBy("id", "updated_on", "ingested_at").limit(50)
    _land(again, landing, ["ingested_at"], 1, start=7)  # re-delivered rows still count
    counts.maintain_quality_by_year(spark, _stream(spark, landing, schema.INCIDENTS), m, d, ck)
    both = raw.unionByName(again)
    cols = ["period", "row_count", "distinct_ids", "null_date_count", "min_date", "max_date"]
    got = counts.read_quality_by_year(spark, m, d)
    assert _rows(got, cols) == _rows(quality_by_period(parse_incidents(both)), cols)

    sink, ck2 = os.path.join(scratch, "rows"), os.path.join(scratch, "ck2")
    counts.land_countable_rows(spark, _stream(spark, landing, schema.INCIDENTS), sink, ck2)
    counts.land_countable_rows(spark, _stream(spark, landing, schema.INCIDENTS), sink, ck2)
    once = counts.daily_counts(counts.countable_rows(raw))
    cols = ["day", "primary_type", "incident_count", "arrests"]
    assert _rows(counts.read_daily_counts(spark, sink), cols) == _rows(once, cols)


def test_a_hot_id_is_reduced_before_the_shuffle(spark):
    rows = spark.range(0, 60_000, numPartitions=4).selectExpr("if(id % 3 = 0, -1, id) AS id", "if(id % 2 = 0, '2024', NULL) AS period")
    reduced = without_near_repeats(rows)
    assert reduced.where("id = -1").count() <= 2 * 4 * 2
    assert reduced.distinct().exceptAll(rows.distinct()).isEmpty() and rows.distinct().exceptAll(reduced.distinct()).isEmpty()
    assert without_near_repeats(rows.limit(0)).count() == 0


def test_the_audit_stream_reads_a_table_of_several_files(spark, scratch):
    # Made-up log lines for the test.
    rows = [(run, "storage", "success", "lake", f"rows of {run}", "2025-01-01") for run in range(6)]
    cols = ["run_id", "step", "status", "source", "details", "ts"]
    spark.createDataFrame(rows, cols).repartition(3).write.parquet(f"{scratch}/pipeline_log.parquet")
    assert _rows(streams.stream_audit_log(spark, scratch), cols) == rows


def test_the_quality_stream_reads_a_table_of_several_files(spark, scratch):
    # Made-up incidents for the test.
    rows = [(i % 7, f"202{i % 3}-01-02T03:04:05.000", "true" if i % 2 else "false") for i in range(20)]
    spark.createDataFrame(rows, "id long, date string, arrest string").repartition(3).write.parquet(f"{scratch}/incidents.parquet")
    found, want = streams.stream_quality_by_year(spark, scratch), reports.quality_by_year(spark, scratch)
    assert _rows(found, found.columns) == _rows(want, found.columns) and found.count() == 3
