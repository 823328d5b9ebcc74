"""Column expressions: parsing, flags, arithmetic, text redaction and seeded draws.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from blotter.functions.arithmetic import pct_change, ratio, ratio_or_zero
from blotter.functions.flags import night_flag, truthy_flag, weekend_flag
from blotter.functions.hashing import fast_uniform, uniform
from blotter.functions.parsing import INCIDENT_TIME_FORMATS, calendar_parts, parse_timestamp
from blotter.functions.text import redact_paths

__all__ = [
    "INCIDENT_TIME_FORMATS",
    "calendar_parts",
    "fast_uniform",
    "night_flag",
    "parse_timestamp",
    "pct_change",
    "ratio",
    "ratio_or_zero",
    "redact_paths",
    "truthy_flag",
    "uniform",
    "weekend_flag",
]
