"""Results of SQL reports, stored until their input changes or they expire.

A result is stored under a key made of the report's SQL and the version of its
input: names, sizes and times of all files that it reads. New, changed or removed
files give another key, so a stored result is never older than its input.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mercato.session import storage, stored_versions


@dataclass(frozen=True)
class Report:
    """SQL over tables written as ``{name}``, of which ``tables`` lists the names."""

    sql: str
    tables: Sequence[str]


@dataclass(frozen=True)
class Answer:
    rows: DataFrame
    from_cache: bool


def listed_files(fs, path) -> Iterator[tuple[str, int, int]]:
    """Name, size and time of every file in ``path`` and below, without hidden ones."""
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(("_", ".")) and "=" not in name:
            continue
        if status.isDirectory():
            yield from listed_files(fs, status.getPath())
        else:
            yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def input_version(spark: SparkSession, folders: Sequence[str]) -> str:
    """A text that changes when a file in ``folders`` is added, removed or written anew.

    Files are listed, not opened, and no Spark job is needed for it.
    """
    files = sorted(file for folder in folders for path, fs in [storage(spark, folder)] for file in listed_files(fs, path))
    return hashlib.sha256(json.dumps(files).encode()).hexdigest()


@dataclass(frozen=True)
class StoredResults:
    """Results below ``path``, used for ``max_age`` at most.

    ``read`` makes a table from its name and folders. Its rules are not part of the
    key: when they change, use another ``path``.
    """

    spark: SparkSession
    path: str
    read: Callable[[str, Sequence[str]], DataFrame]
    max_age: timedelta = timedelta(hours=1)

    def answer(self, report: Report, folders: Mapping[str, Sequence[str]], forced: bool = False) -> Answer:
        """The report over the tables in ``folders``: a stored result if there is one, else, or if ``forced``, a new one.

        Results are numbered by the time at which they were asked for, so one reads
        as old as its input. Of several at once, the last asked for is used from then on.
        """
        inputs = {name: input_version(self.spark, folders[name]) for name in report.tables}
        key = hashlib.sha256(json.dumps([report.sql, inputs], sort_keys=True).encode()).hexdigest()
        asked, stored = time.time_ns() // 1000, stored_versions(self.spark, f"{self.path}/{key}")
        fresh = [at for at in stored if asked - at <= self.max_age / timedelta(microseconds=1)]
        if fresh and not forced:
            return Answer(self.spark.read.parquet(f"{self.path}/{key}/{fresh[-1]}"), True)
        tables = {name: self.read(name, folders[name]) for name in report.tables}
        result = self.spark.sql(report.sql, **tables)
        result.write.parquet(f"{self.path}/{key}/{asked}")
        return Answer(self.spark.read.schema(result.schema).parquet(f"{self.path}/{key}/{asked}"), False)
