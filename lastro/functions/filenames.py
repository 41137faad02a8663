"""Parsers for report file names of the form ``<kind>_<yyyyMMdd>_<export time>.xlsx``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.feeds import FEEDS
from lastro.schema import FILE_NAME

_REPORT_FILENAME_PATTERN = (
    rf"(?s)^({'|'.join(feed.kind for feed in FEEDS)})_[^_]*_.*\.xlsx\z"
)


def report_kind() -> Column:
    """Extract the report kind from ``nome_arquivo``; null if the file is not a known report."""
    return F.nullif(F.regexp_extract(FILE_NAME, _REPORT_FILENAME_PATTERN, 1), F.lit(""))


def name_date(kind: Column) -> Column:
    """Parse the report date that follows the kind in ``nome_arquivo``; null if it is invalid."""
    token = F.get(F.split(FILE_NAME, "_"), F.size(F.split(kind, "_")))
    iso = F.concat_ws(
        "-", F.substring(token, 1, 4), F.substring(token, 5, 2), token.substr(7, 2)
    )
    return F.when(token.rlike(r"^(?!0000)[0-9]{8}\z"), iso.try_cast("date"))
