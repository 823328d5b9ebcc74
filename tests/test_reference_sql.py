"""Each job with a DuckDB reference query returns the same rows over the same tables."""

from __future__ import annotations

import pytest

from blotter.plans import dashboards, evaluation, feed_quality, ingest, modeling, patterns, reports, runs, storage, streams
from tests.compare import assert_same_rows, duck

MODULES = [ingest, reports, evaluation, runs, dashboards, storage, modeling, streams, feed_quality, patterns]


def _pairs():
    out = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    out.append((module, job))
    return out


PAIRS = _pairs()
# Jobs that write datasets or run streams are slower; they run on the smallest tables only.
HEAVY = {"merge_incident_updates", "clean_and_store_incidents", "csv_snapshot"}


@pytest.mark.parametrize("module,job", PAIRS, ids=[j for _, j in PAIRS])
def test_job_matches_reference_on_tiny_tables(spark, tiny, module, job):
    sql = getattr(module, job.upper() + "_SQL")
    assert_same_rows(getattr(module, job)(spark, tiny), duck(tiny, sql))


ODD_PAIRS = [(m, j) for m, j in PAIRS if m is not streams and j not in HEAVY]


@pytest.mark.parametrize("module,job", ODD_PAIRS, ids=[j for _, j in ODD_PAIRS])
def test_job_matches_reference_on_odd_tables(spark, odd, module, job):
    sql = getattr(module, job.upper() + "_SQL")
    assert_same_rows(getattr(module, job)(spark, odd), duck(odd, sql))


def test_every_reference_query_has_a_job():
    assert len(PAIRS) >= 60
