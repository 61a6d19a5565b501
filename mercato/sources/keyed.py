"""Tables kept current by key, load after load.

A table's rows are dealt into buckets by key. A load writes one folder of new
files and then a short list that names the files of every bucket. Readers take
the last complete list, so they see a load whole or not at all, and a load that
fails leaves the table as it was. Files of buckets that a load doesn't touch stay
as they are and stay in the list.

Files are never changed or removed. Those that no list in use names may be
removed by a retention rule of the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.dedup import latest
from mercato.session import file_names, publish_text, read_text


@dataclass(frozen=True)
class KeyedTable:
    """The table in ``path`` with the columns of ``schema`` and a row, or its versions, per ``keys``
    (NULL parts equal). ``dealt_by`` names the key columns that choose the bucket, all by default.

    One task writes a bucket, so choose ``buckets`` for buckets of a few hundred
    megabytes at the size the table will reach, and keep the number from then on.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: Sequence[str]
    buckets: int = 64
    dealt_by: Sequence[str] | None = None

    def versions(self) -> list[int]:
        """Committed versions in order."""
        return sorted(int(name) for name in file_names(self.spark, f"{self.path}/versions") if name.isdigit())

    def files(self, before: int | None = None) -> dict[int, list[str]]:
        """Folders of every bucket, oldest first, after the last version (below ``before``)."""
        versions = [v for v in self.versions() if before is None or v < before]
        listed = json.loads(read_text(self.spark, f"{self.path}/versions/{versions[-1]}")) if versions else {}
        return {int(bucket): folders for bucket, folders in listed.items()}

    def read(self, buckets: Collection[int] | None = None, before: int | None = None) -> DataFrame:
        """Stored rows of all or some buckets, as of the last version (below ``before``)."""
        chosen = [f"{self.path}/data/{folder}/bucket={bucket}" for bucket, folders in self.files(before).items()
                  if buckets is None or bucket in buckets for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], self.schema)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*(self.dealt_by or self.keys)), F.lit(self.buckets)).cast("int")

    def touched(self, rows: DataFrame) -> set[int]:
        """Buckets that ``rows`` belong to."""
        return {r[0] for r in rows.select(self.bucket()).distinct().collect()}

    def commit(self, version: int, rows: DataFrame, replaced: Collection[int] = ()) -> None:
        """Add ``rows`` as ``version``; they take the place of all rows of the ``replaced`` buckets.

        A version that is already there is left as it is, so a repeated load changes nothing.
        """
        if version in self.versions():
            return
        folder = f"{version}-{uuid.uuid4().hex[:8]}"
        (rows.select(*self.schema.names, self.bucket().alias("bucket")).repartition("bucket")
             .write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}"))
        listed = {bucket: folders for bucket, folders in self.files(version).items() if bucket not in replaced}
        for name in file_names(self.spark, f"{self.path}/data/{folder}"):
            if name.startswith("bucket="):
                listed.setdefault(int(name.removeprefix("bucket=")), []).append(folder)
        publish_text(self.spark, f"{self.path}/versions/{version}", json.dumps(listed))

    def rewrite(self, version: int, rows: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``rows`` touch by ``change(stored, rows)``, given their stored rows."""
        touched = self.touched(rows)
        self.commit(version, change(self.read(touched, version), rows), touched)

    def add_versions(self, version: int, rows: DataFrame, most_files: int = 8) -> None:
        """Add row versions, of which :meth:`current_rows` returns the newest per key.

        The cost follows the load, not the table: its newest row per key is added as
        a new file. A bucket that would exceed ``most_files`` is merged into one file
        on the way, so the number of files a reader opens stays bounded.
        """
        touched, files = self.touched(rows), self.files(version)
        full = {bucket for bucket in touched if len(files.get(bucket, ())) >= most_files}
        self.commit(version, latest(self.read(full, version).unionByName(rows.select(*self.schema.names)), self.keys), full)

    def current_rows(self) -> DataFrame:
        """Newest row version of every key, deleted ones included."""
        return latest(self.read(), self.keys)
