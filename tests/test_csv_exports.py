"""CSV exports come back value by value; rows that do not fit are set aside whole."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime, timezone

import pytest

from blotter import schema
from blotter.plans.storage import load_csv_exports
from blotter.sources import land_csv_exports

DECLARED = schema.struct(("id", schema.L), ("note", schema.S), ("ward", schema.I), ("lat", schema.D), ("seen", schema.TS))


def _write(folder: str, name: str, text: str) -> str:
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
        out.write(text)
    return folder


def _load(spark, folder: str, scratch: str, **options):
    usable, unusable = land_csv_exports(spark, folder, os.path.join(scratch, "landed"), declared=DECLARED, required=["id"], **options)
    return usable, {(os.path.basename(r.file), r.reason): r.record for r in unusable.collect()}


def test_files_are_matched_by_their_own_headers(spark, scratch, tmp_path):
    _write(tmp_path, "a.csv", 'id,note,ward,lat,seen\n1,"",007,0.1,2025-01-02T03:04:05.000006Z\n2,,,,\n2,,,,\n3," a ""b"", \\ \r\n é ",,-0.0,\n')
    _write(tmp_path, "b.csv", " SEEN , Extra, NOTE , ID \n,x, 0012 ,9007199254740993\n")
    usable, unusable = _load(spark, str(tmp_path), scratch)
    seen = datetime(2025, 1, 2, 3, 4, 5, 6, tzinfo=timezone.utc)
    rows = Counter((r.id, r.note, r.ward, r.lat, r.seen and r.seen.astimezone(timezone.utc)) for r in usable.collect())
    assert rows == {
        (1, "", 7, 0.1, seen): 1, (2, None, None, None, None): 2, (3, ' a "b", \\ \r\n é ', None, -0.0, None): 1,
        (9007199254740993, " 0012 ", None, None, None): 1,
    }
    assert unusable == {}


def test_rows_that_do_not_fit_are_quarantined_whole(spark, scratch, tmp_path):
    _write(tmp_path, "a.csv", "id,note,ward,lat,seen\n1,good,1,1,\n2,word,one,1,\n3,short\n4,long,1,1,,6\n99999999999999999999,x,1,1,\n5,x,1,1,soon\n")
    _write(tmp_path, "narrow.csv", "note,id\nfine,6\nalone\nx,7,8\n")
    usable, unusable = _load(spark, str(tmp_path), scratch)
    assert sorted(r.id for r in usable.collect()) == [1, 6]
    assert set(unusable) == {
        ("a.csv", "ward is not int"), ("a.csv", "2 fields instead of 5"), ("a.csv", "6 fields instead of 5"), ("a.csv", "id is not bigint"),
        ("a.csv", "seen is not timestamp"), ("narrow.csv", "1 fields instead of 2"), ("narrow.csv", "3 fields instead of 2"),
    }
    assert '"ward":"one"' in unusable["a.csv", "ward is not int"] and "3,short" in unusable["a.csv", "2 fields instead of 5"]


def test_missing_required_columns_are_all_named(spark, scratch, tmp_path):
    _write(tmp_path, "a.csv", "id,date,arrest,domestic,beat\n1,,,,\n")
    with pytest.raises(Exception, match=r"missing required columns: \['primary_type', 'district'\]"):
        load_csv_exports(spark, str(tmp_path), os.path.join(scratch, "landed"), os.path.join(scratch, "audit"))


def test_wider_files_need_a_number_of_columns(spark, scratch, tmp_path):
    _write(tmp_path, "a.csv", "a,b,c,d,e,id\n,,,,,5\n")
    with pytest.raises(Exception, match="pass columns=6"):
        _load(spark, str(tmp_path), scratch)
    assert [r.id for r in _load(spark, str(tmp_path), scratch, columns=6)[0].collect()] == [5]


def test_the_load_is_audited(spark, scratch, tmp_path):
    _write(tmp_path, "a.csv", "id,date,primary_type,arrest,domestic,district,beat,ward\n1,,,,,,,\n2,,,,,,,x\n1,,,,,,,\n")
    audit = os.path.join(scratch, "audit")
    assert load_csv_exports(spark, str(tmp_path), os.path.join(scratch, "landed"), audit).columns == schema.INCIDENTS.names
    row = spark.read.schema(schema.RUN_AUDIT).parquet(audit).first()
    assert (row.source, row.row_count, row.details) == (str(tmp_path), 2, "quarantined=1")
