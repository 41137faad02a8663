"""Sources from which a loader reads deliveries."""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.feeds import Feed
from lastro.functions.dates import timestamp_ntz_literal
from lastro.plans.intake.files import report_files
from lastro.runtime import materialize
from lastro.schema import FILE_NAME, MODIFIED_AT
from lastro.sources import workbooks
from lastro.sources.landing import read_landing_folder
from lastro.sources.tables import Tables


class DeliverySource(Protocol):
    """Lists deliveries cheaply, so that only the selected one has to be read."""

    def deliveries(self, feed: Feed) -> DataFrame:
        """Return the feed's delivery file names and modification times. May contain duplicates."""

    def open(
        self, feed: Feed, file_name: str, modified_at: datetime
    ) -> DataFrame | None:
        """Return the raw rows of one delivery, or None if its file is unreadable."""


class RawTableSource:
    """Reads deliveries already parsed into the ``raw_<kind>`` tables."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def deliveries(self, feed: Feed) -> DataFrame:
        return self._tables.read(feed.raw).select(FILE_NAME, MODIFIED_AT)

    def open(self, feed: Feed, file_name: str, modified_at: datetime) -> DataFrame:
        predicate = (F.col(FILE_NAME) == file_name) & (
            F.col(MODIFIED_AT) == timestamp_ntz_literal(modified_at)
        )
        return self._tables.read(feed.raw).filter(predicate)


class WorkbookSource:
    """Reads deliveries from a DataFrame of xlsx files, parsing only the file that is opened."""

    def __init__(self, files: DataFrame):
        self._files = files

    def deliveries(self, feed: Feed) -> DataFrame:
        return (
            report_files(self._files)
            .filter(F.col("kind") == feed.kind)
            .select(FILE_NAME, MODIFIED_AT)
        )

    def open(
        self, feed: Feed, file_name: str, modified_at: datetime
    ) -> DataFrame | None:
        fields = materialize(
            workbooks.read_fields(report_files(self._fetch(file_name)), tasks=1)
        )
        if (
            workbooks.select_file_metadata(fields)
            .filter(~F.col("unreadable"))
            .isEmpty()
        ):
            return None
        return workbooks.to_raw_rows(fields, feed)

    def _fetch(self, file_name: str) -> DataFrame:
        return self._files.filter(F.col(FILE_NAME) == file_name)


class LandingFolderSource(WorkbookSource):
    """Reads deliveries from xlsx files in a landing folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(read_landing_folder(spark, path))
        self._path = path

    def _fetch(self, file_name: str) -> DataFrame:
        return read_landing_folder(
            self._files.sparkSession, self._path, only=[file_name]
        )
