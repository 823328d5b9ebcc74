"""Near repeats against brute force, on made-up places around the globe."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest

from blotter.operators.near_repeats import _Grid, near_repeats

START = datetime(2025, 1, 1, tzinfo=timezone.utc)
COLUMNS = "id string, date_ts timestamp, primary_type string, latitude double, longitude double"


def _metres(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1, math.sqrt(half)))


def _expected(rows) -> dict[str, int]:
    return {
        i: sum(t - timedelta(days=14) <= u < t and kind == other and _metres((lat, lon), (y, x)) <= 200 for _, u, other, y, x in rows)
        for i, t, kind, lat, lon in rows
    }


@pytest.mark.parametrize("lat,lon", [(41.8, -87.6), (0.0, 180.0), (89.9995, 10.0), (-90.0, 0.0), (70.0, -180.0)])
def test_counts_match_brute_force(spark, lat, lon):
    draw, rows = random.Random(lat), []
    for i in range(160):
        y = lat + draw.uniform(-0.003, 0.003)
        y = max(-90.0, min(90.0, y))
        x = lon + draw.uniform(-0.003, 0.003) / max(0.001, math.cos(math.radians(y)))
        x = (x + 180) % 360 - 180
        place = (y, x) if i % 4 else (lat, -lon if abs(lon) == 180 and i % 8 else lon)
        rows.append((str(i), START + timedelta(hours=draw.randrange(0, 1200, 6)), draw.choice("AB"), *place))
    found = {r.id: r.near_repeats for r in near_repeats(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == _expected(rows)
    assert max(found.values()) > 5


def test_edges_of_time_and_rows_left_out(spark):
    rows = [
        ("first", START, "A", 1.0, 1.0), ("same instant", START, "A", 1.0, 1.0),
        ("two weeks", START + timedelta(days=14), "A", 1.0, 1.0), ("later", START + timedelta(days=14, microseconds=1), "A", 1.0, 1.0),
        ("no place", START, "A", None, 1.0), ("off the globe", START, "A", 91.0, 1.0), ("not a number", START, "A", 1.0, math.nan),
    ]
    found = {r.id: r.near_repeats for r in near_repeats(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert found == {"first": 0, "same instant": 0, "two weeks": 2, "later": 1}
    assert near_repeats(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_hot_block_costs_no_pairs_and_is_dealt_out_by_time(spark):
    from pyspark.sql import functions as F

    n = 200_000
    block = spark.range(n).select(
        F.col("id").cast("string").alias("id"), F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id") * 120).alias("date_ts"),
        F.lit("A").alias("primary_type"), F.lit(41.8).alias("latitude"), F.lit(-87.6).alias("longitude"),
    )
    found = near_repeats(block).agg(F.sum("near_repeats"), F.max("near_repeats")).first()
    reach = 14 * 86_400 // 120
    assert tuple(found) == (reach * (reach - 1) // 2 + (n - reach) * reach, reach)


def test_incidents_are_shuffled_once_with_few_copies(spark, capsys):
    from pyspark.sql import functions as F

    city = spark.range(20_000).select(
        F.col("id").cast("string").alias("id"), F.timestamp_seconds(F.lit(1_735_689_600) + F.col("id") * 600).alias("date_ts"),
        F.lit("A").alias("primary_type"), (F.rand(1) * 0.3 + 41.6).alias("latitude"), (F.rand(2) * 0.3 - 87.8).alias("longitude"),
    )
    near_repeats(city).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    grid = _Grid(200)
    tiles = city.select(F.explode(grid.around(F.col("latitude"), F.col("longitude"))))
    assert 20_000 < tiles.count() < 1.6 * 20_000
