"""Stored dataset: partition round trips, pruning, merges, snapshots and source fallback."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blotter import schema
from blotter.operators.cleaning import clean_incidents
from blotter.plans.storage import apply_updates, ensure_store, ingest_clean_store
from blotter.sources import read_first_available, read_stored_incidents, write_partitioned, write_snapshot_csv
from blotter.sources.sinks import nth_row

T0 = dt.datetime(2025, 1, 1)


def _stored_rows(spark, rows):
    """Stored clean rows: (id, primary_type, year, updated_on)."""
    df = spark.createDataFrame(rows, "id string, primary_type string, year int, updated_on timestamp")
    fill = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema.STORED_CLEAN.fields
        if f.name not in ("id", "primary_type", "year", "updated_on")
    }
    fill.update({"district": F.lit("001"), "beat": F.lit("0111"), "date": F.lit("2025-02-01T10:00:00")})
    return df.withColumns(fill).select(*[f.name for f in schema.STORED_CLEAN.fields])


def test_partition_values_survive_a_round_trip(spark, scratch):
    values = ["THEFT ", " THEFT", "A/B", "007", "Motor Vehicle Theft", "Ünïcode"]
    rows = [(str(i), v, 2024 + i % 2, T0) for i, v in enumerate(values)]
    path = os.path.join(scratch, "store")
    write_partitioned(_stored_rows(spark, rows), path)
    back = read_stored_incidents(spark, path)
    assert sorted((r["id"], r["primary_type"], r["year"]) for r in back.collect()) == sorted(
        (i, v, y) for i, v, y, _ in rows
    )


def test_filters_on_partition_columns_prune_folders(spark, scratch):
    rows = [(str(i), t, y, T0) for i, (t, y) in enumerate([("BATTERY", 2025), ("BATTERY", 2024), ("THEFT", 2025)])]
    path = os.path.join(scratch, "store")
    write_partitioned(_stored_rows(spark, rows), path)
    pruned = read_stored_incidents(spark, path).filter((F.col("year") == 2025) & (F.col("primary_type") == "BATTERY"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = pruned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "= 2025)" in partition_filters and "= BATTERY)" in partition_filters
    assert [r["id"] for r in pruned.collect()] == ["0"]


def _updates(spark, rows):
    """Correction rows: (id, updated_on, op, primary_type)."""
    df = spark.createDataFrame(rows, "id long, updated_on timestamp, op string, primary_type string")
    upsert = F.col("op") == "upsert"
    return df.select(
        "id", "updated_on", "op",
        F.when(upsert, F.lit("2025-03-01T10:00:00")).alias("date"), "primary_type",
        F.when(upsert, F.lit("true")).alias("arrest"), F.when(upsert, F.lit("false")).alias("domestic"),
        F.when(upsert, F.lit("002")).alias("district"), F.when(upsert, F.lit("0222")).alias("beat"),
    )


def test_merge_rules_and_idempotence(spark, scratch):
    store = os.path.join(scratch, "store")
    base = [("1", "THEFT", 2025, T0), ("2", "RARE", 2025, T0), ("3", "THEFT", 2025, T0), ("4", "THEFT", 2025, T0)]
    write_partitioned(_stored_rows(spark, base), store)
    later, earlier = T0 + dt.timedelta(days=1), T0 - dt.timedelta(days=1)
    updates = _updates(
        spark,
        [
            (1, later, "upsert", "BATTERY"),  # update that moves partition
            (2, later, "delete", None),  # the only row of its partition
            (3, earlier, "upsert", "ARSON"),  # stale: ignored
            (5, later, "upsert", "ARSON"),  # new id
            (5, later, "upsert", "ARSON"),  # re-delivered copy
            (6, later, "delete", None),  # delete of an unknown id
        ],
    )
    counts = apply_updates(spark, store, updates)
    assert counts == {"inserted": 1, "updated": 1, "deleted": 1}
    first = sorted((r["id"], r["primary_type"]) for r in read_stored_incidents(spark, store).collect())
    assert first == [("1", "BATTERY"), ("3", "THEFT"), ("4", "THEFT"), ("5", "ARSON")]
    apply_updates(spark, store, updates)
    second = sorted((r["id"], r["primary_type"]) for r in read_stored_incidents(spark, store).collect())
    assert second == first


def test_merge_into_an_empty_store(spark, scratch):
    store = os.path.join(scratch, "store")
    ensure_store(spark, store)
    apply_updates(spark, store, _updates(spark, [(9, T0, "upsert", "THEFT")]))
    assert [r["id"] for r in read_stored_incidents(spark, store).collect()] == ["9"]


def test_snapshot_keeps_the_smallest_ids_as_text(spark, scratch):
    rows = [(str(i), "THEFT ", 2025, T0) for i in [5, 10, 100, 2, 30]]
    path = os.path.join(scratch, "snap")
    write_snapshot_csv(_stored_rows(spark, rows), path, ["id"], 3)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.option("header", True).csv(path)
    assert [r["id"] for r in back.collect()] == ["10", "100", "2"]
    assert back.first()["primary_type"] == "THEFT "


def test_nth_row_equals_a_sort(spark):
    # Keys with a null, ties and a value that holds most rows.
    rows = [(k, i) for i, k in enumerate([None, "b", "a", "c", "", "b"] + ["m"] * 50)]
    df = spark.createDataFrame(rows, "k string, i int").repartition(5)
    ranked = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    for n in (1, 2, 5, 30, len(rows)):
        assert tuple(nth_row(df, ["k", "i"], n)) == ranked[n - 1]
        assert nth_row(df, ["k"], n)["k"] == ranked[n - 1][0]
    assert nth_row(df, ["k"], len(rows) + 1) is None and nth_row(df.limit(0), ["k"], 1) is None


def test_snapshot_of_ties_and_nulls_has_n_rows(spark, scratch):
    df = spark.createDataFrame([("b", 1), (None, 2), ("b", 3), ("b", 4), ("c", 5)], "id string, v int")
    for n, ids in ((0, []), (1, [None]), (3, [None, "b", "b"]), (9, [None, "b", "b", "b", "c"])):
        top = write_snapshot_csv(df, os.path.join(scratch, f"top-{n}"), ["id"], n)
        assert [r["id"] for r in top.collect()] == ids


def test_source_fallback_and_failure(spark, tiny, scratch):
    missing = os.path.join(scratch, "nowhere")
    real = os.path.join(tiny, "incidents.parquet")
    df, used = read_first_available(spark, [missing, real], "parquet", schema.INCIDENTS)
    assert used == real and df.columns[0] == "id"
    with pytest.raises(FileNotFoundError) as err:
        read_first_available(spark, [missing, missing + "2"], "parquet")
    assert "nowhere2" in str(err.value)


def test_failed_ingest_still_writes_its_audit_row(spark, scratch):
    bad = os.path.join(scratch, "bad")
    spark.createDataFrame([(1, "x")], "id long, date string").write.parquet(bad)
    audit = os.path.join(scratch, "audit")
    with pytest.raises(ValueError, match="missing required columns"):
        ingest_clean_store(spark, [bad], os.path.join(scratch, "store"), audit_table=audit, fmt="parquet")
    rows = spark.read.schema(schema.RUN_AUDIT).parquet(audit).collect()
    assert [(r["step"], r["status"]) for r in rows] == [("ingestion", "failed")]


def test_report_csv_is_one_sorted_file(spark, scratch):
    from blotter.operators.trends import trend_order
    from blotter.sources import write_report_csv

    rows = [(2024, "A", 2), (2025, "B", 1), (2024, "C", 1), (2025, "A ", 2)]
    df = spark.createDataFrame(rows, "year int, primary_type string, rank_in_year int").repartition(3)
    path = os.path.join(scratch, "report")
    write_report_csv(df, path, trend_order())
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines == ["year,primary_type,rank_in_year", "2025,B,1", "2025,A ,2", "2024,C,1", "2024,A,2"]


def _files(store: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def test_updates_that_change_nothing_rewrite_no_file(spark, scratch):
    """Made-up incidents; one has an empty category, which must survive a merge."""
    columns = "id long, date string, primary_type string, arrest string, domestic string, district string, beat string, updated_on timestamp"
    day = lambda n: dt.datetime(2025, 3, n)
    stored = [(1, "2025-02-01T10:00:00", "", "true", "false", "001", "0101", day(5)), (2, "2025-02-02T10:00:00", "ARSON", "true", "false", "001", "0101", day(5))]
    store = os.path.join(scratch, "store")
    write_partitioned(clean_incidents(spark.createDataFrame(stored, columns)), store)

    def merge(*rows):
        updates = spark.createDataFrame([(*r, "upsert") for r in rows], columns + ", op string")
        return apply_updates(spark, store, updates, os.path.join(scratch, "audit"), os.path.join(scratch, "deletes"))

    before = _files(store)
    stale = (2, "2025-02-02T10:00:00", "ARSON", "false", "false", "001", "0101", day(1))
    assert set(merge(stale, stored[0], stored[1]).values()) == {0}
    assert _files(store) == before
    assert merge((1, "2025-02-01T10:00:00", "", "false", "false", "001", "0101", day(9)))["updated"] == 1
    assert {r.id: (r.primary_type, r.arrest) for r in read_stored_incidents(spark, store).collect()} == {"1": ("", "false"), "2": ("ARSON", "true")}
    assert {f for f in before if "ARSON" in f} <= _files(store)


def test_unreadable_deletes_fail_the_merge(spark, scratch):
    columns = "id long, date string, primary_type string, arrest string, domestic string, district string, beat string, updated_on timestamp, op string"
    store, deletes = os.path.join(scratch, "store"), os.path.join(scratch, "deletes")
    ensure_store(spark, store)
    os.makedirs(deletes)
    with open(os.path.join(deletes, "part-0.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        apply_updates(spark, store, spark.createDataFrame([], columns), os.path.join(scratch, "audit"), deletes)


def test_restated_figures_come_from_signed_changes(spark, scratch):
    from blotter.plans.storage import restate_report

    store, reports, audit = (os.path.join(scratch, x) for x in ("store", "reports", "audit"))
    rows = [("1", "THEFT", 2025, T0), ("2", "THEFT", 2025, T0), ("3", "ARSON", 2025, T0), ("4", "FRAUD", 2025, T0)]
    write_partitioned(_stored_rows(spark, rows), store)
    later = T0 + dt.timedelta(days=1)
    updates = _updates(spark, [(1, later, "delete", None), (3, later, "upsert", "ROBBERY"), (4, later, "upsert", "FRAUD"), (5, later, "upsert", "THEFT")])
    arrested = updates.withColumn("arrest", F.when(F.col("op") == "upsert", (F.col("id") == 4).cast("string")))
    families = spark.createDataFrame([("THEFT", "Property")], "primary_type string, crime_family string")
    found = {tuple(r)[1:] for r in restate_report(spark, store, arrested.union(arrested), families, reports, audit).collect()}
    # One theft goes and another comes, so the figures of thefts stay as they are.
    assert found == {("ARSON", 1, 0, 0, 0), ("ROBBERY", 0, 1, 0, 0), ("FRAUD", 1, 1, 0, 1)}
    written = spark.read.option("header", True).csv(os.path.join(reports, "changed-figures"))
    assert written.count() == 3 and spark.read.option("header", True).csv(os.path.join(reports, "trend")).count() == 3
    log = spark.read.schema(schema.RUN_AUDIT).parquet(audit).where("step = 'restatement'").first()
    assert log.row_count == 3
    assert restate_report(spark, store, arrested, families, reports, audit).count() == 0


def test_clean_store_is_written_once_per_version_of_the_feed(spark, scratch, tiny):
    from blotter.plans.inputs import raw_incidents, shared_store

    feed = os.path.join(scratch, "incidents.parquet")
    raw_incidents(spark, tiny).limit(500).write.parquet(feed)
    first = shared_store(spark, scratch)
    written = {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(first) for f in files}
    assert shared_store(spark, scratch) == first
    assert written == {f: os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(first) for f in files}
    raw_incidents(spark, tiny).limit(10).write.mode("append").parquet(feed)
    assert shared_store(spark, scratch) != first
