"""Near repeats: how many incidents happened close by shortly before each incident.

Incidents are dealt out once, by category, tile of the globe and stretch of time. Tiles and stretches
are several times as large as the neighbourhood, so few incidents are also needed next door. Each task
then counts with sorted arrays: an incident looks up, per place within reach, how many incidents that
place had in its time. A block with very many incidents thus costs no pairs of incidents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import degrees, pi, sin

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Mean radius of the earth in metres.
EARTH_RADIUS = 6_371_008.8

#: Height of a tile in reaches, and length of a stretch in spans of time.
TILE, STRETCH = 10, 3

_SECOND = 1_000_000
_GROUP = ["primary_type", "stretch", "tile"]


class _Grid:
    """Tiles of the globe; those near the poles are wider in degrees, down to half a row around a pole."""

    def __init__(self, metres: float):
        self.angle = min(metres / EARTH_RADIUS * (1 + 1e-9) + 1e-12, pi / 2)
        self.side = min(TILE * self.angle, pi / 2)
        self.reach, self.height = degrees(self.angle), degrees(self.side)

    @staticmethod
    def _longitudes(lat: Column, angle: float) -> Column:
        """Degrees of longitude, or slightly more, that a circle at a latitude spans to either side."""
        # The arcsine of x is at most x + 0.571 x^3, which is far quicker to work out.
        x = F.lit(sin(angle)) / F.cos(F.radians(lat))
        return F.when(F.abs(lat) + degrees(angle) >= 90, 180.0).otherwise(F.least(F.degrees(x + x * x * x * 0.571), F.lit(180.0)))

    def tile(self, lat: Column, lon: Column) -> Column:
        row = F.floor((lat + 90) / self.height)
        outer = F.greatest(F.abs(row * self.height - 90), F.abs((row + 1) * self.height - 90))
        columns = F.greatest(F.floor(360 / self._longitudes(outer, self.side)), F.lit(1))
        return row * F.lit(1 << 32) + F.pmod(F.floor((lon + 180) / 360 * columns), columns)

    def around(self, lat: Column, lon: Column) -> Column:
        """All tiles that hold places within reach, also across the 180th meridian.

        No tile is smaller than the reach, so each of them holds the middle, a side or a corner of the
        box around the circle.
        """
        wide = self._longitudes(lat, self.angle)
        return F.array_distinct(F.array(*[
            self.tile(y, x) for y in (lat - self.reach, lat, lat + self.reach) for x in (lon - wide, lon, lon + wide)
        ]))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted batches as tables that each hold all rows of their groups."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = [batch.column(c)[-1] for c in _GROUP]
        same = np.logical_and.reduce([pc.equal(batch.column(c), k).to_numpy(zero_copy_only=False) for c, k in zip(_GROUP, key)])
        cut = batch.num_rows - int(same.sum())
        if held and (cut or key != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = key
    if held:
        yield pa.Table.from_batches(held)


def _listed(starts: np.ndarray, ends: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every (i, j) with ``starts[i] <= j < ends[i]``, in blocks of about ``size``."""
    lengths = ends - starts
    before = np.concatenate([[0], np.cumsum(lengths)])
    first = 0
    while first < len(starts):
        stop = max(int(np.searchsorted(before, before[first] + size, "right")) - 1, first + 1)
        i = np.repeat(np.arange(first, stop), lengths[first:stop])
        yield i, np.arange(before[first], before[stop]) - before[i] + starts[i]
        first = stop


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before; the first does."""
    return np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])


def _count_earlier(rows: pa.Table, metres: float, span: int) -> np.ndarray:
    """Per row that asks, the incidents of its group within ``metres`` and at most ``span`` before."""
    kind = rows["primary_type"].combine_chunks().dictionary_encode().indices.to_numpy()
    stretch, tile, at, lat, lon, asks = (rows[c].to_numpy() for c in ("stretch", "tile", "at", "lat", "lon", "asks"))
    order = np.lexsort((at, lon, lat, tile, stretch, kind))
    kind, stretch, tile, at, lat, lon, asks = (c[order] for c in (kind, stretch, tile, at, lat, lon, asks))
    new_group = _changes(kind, stretch, tile)
    new_place = new_group | _changes(lat, lon)
    place, heads = np.cumsum(new_place) - 1, np.flatnonzero(new_place)

    # Places by group and latitude in steps of 1e-7 degrees, so that a search finds those as far north.
    group, north = (np.cumsum(new_group)[heads]) << 32, ((lat[heads] + 90) * 1e7).astype(np.int64)
    reach = int(degrees(metres / EARTH_RADIUS) * 1e7) + 2 if metres < EARTH_RADIUS * pi / 2 else 1_800_000_000
    phi, theta = np.radians(lat[heads]), np.radians(lon[heads])
    cosine, limit = np.cos(phi), sin(min(metres / (2 * EARTH_RADIUS), pi / 2)) ** 2

    # Times as ranks, so that place and time make one sorted number.
    times, rank = np.unique(at, return_inverse=True)
    since, width = np.searchsorted(times, at - span), len(times) + 1
    happened = place * width + rank

    asking = np.flatnonzero(asks)
    own = np.unique(place[asking])
    counts = np.zeros(len(at), np.int64)
    starts = np.searchsorted(group + north, group[own] + np.maximum(north[own] - reach, 0))
    ends = np.searchsorted(group + north, group[own] + np.minimum(north[own] + reach, 1_800_000_000), "right")
    for i, there in _listed(starts, ends):
        here = own[i]
        half = np.sin((phi[there] - phi[here]) / 2) ** 2 + cosine[here] * cosine[there] * np.sin((theta[there] - theta[here]) / 2) ** 2
        here, there = here[half <= limit], there[half <= limit]
        for j, k in _listed(np.searchsorted(place[asking], here), np.searchsorted(place[asking], here, "right")):
            row, line = asking[k], there[j] * width
            found = np.searchsorted(happened, line + rank[row]) - np.searchsorted(happened, line + since[row])
            np.add.at(counts, row, found)
    result = np.empty_like(counts)
    result[order] = counts
    return result[rows["asks"].to_numpy()]


def near_repeats(incidents: DataFrame, metres: float = 200, days: int = 14) -> DataFrame:
    """Per incident, the earlier ones of its category within ``metres`` and ``days``.

    ``incidents`` has ``id``, ``date_ts``, ``primary_type``, ``latitude`` and ``longitude``, one row
    per id. Rows without a place on the globe, a time or a category are left out. Returns ``id``,
    ``date_ts``, ``primary_type`` and ``near_repeats``. Incidents at the same instant do not count for
    each other; those exactly ``days`` apart do.
    """
    span, grid = days * 86_400 * _SECOND, _Grid(metres)
    on_globe = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    rows = incidents.where(on_globe & F.col("date_ts").isNotNull() & F.col("primary_type").isNotNull()).select(
        "id", "primary_type", F.unix_micros("date_ts").alias("at"),
        # Minus zero is zero, so that both are one place.
        (F.col("latitude") + 0.0).alias("lat"), (F.col("longitude") + 0.0).alias("lon"),
    )
    # An incident asks in its own tile and stretch, and is counted in all that it can be near to.
    length = STRETCH * span
    stretches = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + span) / length))
    dealt = (
        rows.select("*", grid.tile(F.col("lat"), F.col("lon")).alias("home"), grid.around(F.col("lat"), F.col("lon")).alias("tiles"))
        .withColumn("tile", F.explode("tiles"))
        .withColumn("stretch", F.explode(stretches))
        .withColumn("asks", (F.col("tile") == F.col("home")) & (F.col("stretch") == F.floor(F.col("at") / length)))
        .withColumn("id", F.when(F.col("asks"), F.col("id")))
        .drop("home", "tiles")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            asking = group.filter(group["asks"]).select(["id", "at", "primary_type"])
            yield from asking.append_column("near_repeats", pa.array(_count_earlier(group, metres, span))).to_batches()

    id_type = incidents.schema["id"].dataType.simpleString()
    found = dealt.repartition(*_GROUP).sortWithinPartitions(*_GROUP).mapInArrow(count, f"id {id_type}, at long, primary_type string, near_repeats long")
    return found.select("id", F.timestamp_micros("at").alias("date_ts"), "primary_type", "near_repeats")
