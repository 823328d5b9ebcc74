"""Redaction of local paths in free text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PROJECT_MARK = "<project>"
PATH_MARK = "<path>"
# A macOS home path, and a drive letter with one or more backslashes; each with the rest of the token.
HOME_PATH_PATTERN = r"/Users/\S*"
DRIVE_PATH_PATTERN = r"[A-Za-z]:\\+\S*"


# Any absolute path of two or more parts, with or without a scheme.
ABSOLUTE_PATH_PATTERN = r"(?:\b[a-z][a-z0-9+.-]*:)?(?<![\w/])/+[\w.~@%=+-]+(?:/[\w.~@%=+,:-]*)+"


def hide_paths(text: str) -> str:
    """A failure text of a job without the absolute paths that it names."""
    for pattern in (HOME_PATH_PATTERN, DRIVE_PATH_PATTERN, ABSOLUTE_PATH_PATTERN):
        text = re.sub(pattern, PATH_MARK, text)
    return text


def redact_paths(text: Column | str, project_root: str) -> Column:
    """Hide local file locations in log text.

    Null becomes the empty string; every occurrence of ``project_root`` becomes
    ``<project>``; then home-folder paths and drive-letter paths become ``<path>``.
    """
    col = F.col(text) if isinstance(text, str) else text
    out = F.coalesce(col, F.lit(""))
    if project_root:
        out = F.replace(out, F.lit(project_root), F.lit(PROJECT_MARK))
    out = F.regexp_replace(out, HOME_PATH_PATTERN, PATH_MARK)
    return F.regexp_replace(out, DRIVE_PATH_PATTERN, PATH_MARK)
