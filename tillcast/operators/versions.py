"""Numbered versions of the daily series, so that a forecast can be traced to the data it saw.

A store has a folder of daily sums for each version, and ``log``, which lists the versions added
and dropped. A version is listed only after its sums are written, and dropped from the list before
its folder is deleted. So a run that breaks off at any point leaves every listed version readable.
Writers of one store must run one after another.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import series as ser
from tillcast.session import delete_folder
from tillcast.sources.logs import path_exists


class SeriesVersions:
    """The versions in the folder ``store`` of series with the key columns ``keys``."""

    def __init__(self, spark: SparkSession, store: str, keys: list[str]):
        self._spark, self._store, self._keys, self._made = spark, store, keys, set()

    def _log(self) -> list[Row]:
        if not path_exists(self._spark, f"{self._store}/log"):
            return []
        return self._spark.read.parquet(f"{self._store}/log").orderBy("version").collect()

    def _note(self, rows: list[tuple[int, str, bool]]) -> None:
        log = self._spark.createDataFrame(rows, "version INT, folder STRING, dropped BOOLEAN")
        log.coalesce(1).write.mode("append").parquet(f"{self._store}/log")

    def listed(self) -> list[tuple[int, str]]:
        """Number and folder of each version that can be read, oldest first."""
        log = self._log()
        dropped = {r.version for r in log if r.dropped}
        return [(r.version, r.folder) for r in log if r.version not in dropped]

    def add(self, records: DataFrame, as_of: dt.datetime | None = None) -> int:
        """Add a version: the newest one's amounts and those of ``records`` (keys, ds, y); returns its number."""
        number = 1 + max((r.version for r in self._log()), default=0)
        sums = ser.exact_sums(records, self._keys)
        for _, newest in self.listed()[-1:]:
            before = self._spark.read.parquet(f"{self._store}/{newest}").select(*sums.columns)
            sums = ser.exact_sums(before.unionByName(sums), self._keys)
        folder = f"version-{number}-{uuid.uuid4().hex[:12]}"
        stamps = {"version": F.lit(number), "as_of": F.lit(as_of).cast("timestamp")}
        sums.withColumns(stamps).write.parquet(f"{self._store}/{folder}")
        self._made.add(folder)
        self._note([(number, folder, False)])
        return number

    def keep_newest(self, n: int) -> None:
        """Drop all versions but the newest ``n``.

        Folders that this object wrote are deleted. Those of earlier runs are only taken off the
        list; :meth:`unused` names them.
        """
        if n < 1:
            raise ValueError("at least one version must stay")
        old = self.listed()[:-n]
        if old:
            self._note([(number, folder, True) for number, folder in old])
        for _, folder in old:
            if folder in self._made:
                delete_folder(self._spark, f"{self._store}/{folder}")

    def unused(self) -> list[str]:
        """Folders of dropped versions that still take up space."""
        paths = [f"{self._store}/{r.folder}" for r in self._log() if r.dropped]
        return [p for p in paths if path_exists(self._spark, p)]

    def read(self) -> DataFrame:
        """Dense daily series of all listed versions: ``version``, ``as_of``, the keys, ``ds`` and ``y``."""
        by = ["version", "as_of", *self._keys]
        sums = self._spark.read.parquet(*[f"{self._store}/{folder}" for _, folder in self.listed()])
        return ser.fill_calendar(sums.withColumn("y", ser.whole_amount("y")), by)
