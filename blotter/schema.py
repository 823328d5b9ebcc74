"""Column roles, declared table schemas and report schemas.

Every table the jobs read is read with a declared schema, so type inference
never runs and partition columns keep their declared types on read-back.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns a raw incident feed must carry (after names are lower-cased and trimmed).
REQUIRED_INCIDENT_COLUMNS = ["id", "date", "primary_type", "arrest", "domestic", "district", "beat"]

# Fields a row needs to be usable by the reports.
COMPLETE_FIELDS = ["id", "date_ts", "primary_type", "district", "beat"]

# Columns derived by cleaning, in order.
DERIVED_COLUMNS = ["date_ts", "year", "month", "hour", "arrest_label", "domestic_int"]

# The clean incident table: the required text columns followed by the derived ones.
CLEAN_COLUMNS = REQUIRED_INCIDENT_COLUMNS + DERIVED_COLUMNS

# Partition layout of the stored clean dataset.
PARTITION_COLUMNS = ["year", "primary_type"]

# Family given to categories the dimension does not list.
DEFAULT_FAMILY = "Other"

# Model families in tie-break order, and the baseline that never wins.
TUNED_MODELS = ["logistic_regression", "random_forest", "gbt"]
BASELINE_MODEL = "baseline_logistic"

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INCIDENTS = struct(
    ("id", L), ("case_number", S), ("date", S), ("block", S), ("iucr", S), ("primary_type", S),
    ("description", S), ("location_description", S), ("arrest", S), ("domestic", S), ("beat", S),
    ("district", S), ("ward", I), ("community_area", I), ("fbi_code", S), ("latitude", D),
    ("longitude", D), ("updated_on", TS), ("ingested_at", TS),
)

INCIDENT_UPDATES = struct(
    ("id", L), ("updated_on", TS), ("op", S), ("date", S), ("primary_type", S), ("arrest", S),
    ("domestic", S), ("district", S), ("beat", S),
)

CRIME_FAMILIES = struct(("primary_type", S), ("crime_family", S))

MODEL_PREDICTIONS = struct(
    ("run_id", L), ("model_name", S), ("split", S), ("incident_id", L), ("label", D),
    ("probability", D), ("prediction", D),
)

JOB_TIMINGS = struct(
    ("run_id", L), ("job", S), ("test_type", S), ("workers", I), ("data_fraction", D),
    ("runtime_sec", D), ("status", S), ("started_at", TS), ("bottleneck_hint", S),
)

PIPELINE_LOG = struct(("run_id", L), ("step", S), ("status", S), ("source", S), ("details", S), ("ts", S))

TABLES = {
    "incidents": INCIDENTS,
    "incident_updates": INCIDENT_UPDATES,
    "crime_families": CRIME_FAMILIES,
    "model_predictions": MODEL_PREDICTIONS,
    "job_timings": JOB_TIMINGS,
    "pipeline_log": PIPELINE_LOG,
}

# The stored clean dataset. Partition columns come last, as a partitioned read returns them.
STORED_CLEAN = struct(
    ("id", S), ("date", S), ("arrest", S), ("domestic", S), ("district", S), ("beat", S),
    ("date_ts", TS), ("month", I), ("hour", I), ("arrest_label", D), ("domestic_int", I),
    ("updated_on", TS), ("year", I), ("primary_type", S),
)

QUALITY = struct(
    ("period", S), ("row_count", L), ("distinct_ids", L), ("duplicate_id_count", L),
    ("null_date_count", L), ("arrest_rate", D), ("domestic_rate", D), ("min_date", TS), ("max_date", TS),
)

AUDIT = struct(("run_id", L), ("step", S), ("status", S), ("source", S), ("details", S), ("ts", S))

RUN_AUDIT = struct(
    ("run_id", S), ("step", S), ("status", S), ("source", S), ("row_count", L), ("details", S), ("ts", TS),
)
