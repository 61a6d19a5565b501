"""Type-2 change history (slowly changing dimensions) as set operations.

Histories are built from *runs*: each load (batch) contributes at most one
row per key. The rules of a sequential snapshot job -- "open a version when
the key is new or changed, close the open one" -- become window expressions
over the (key, run) grain, so all loads are applied in one distributed pass
instead of one job per load. A key's window holds at most one row per run,
so its size is bounded by the number of loads, not by the data volume.

Incremental use (one new batch on top of stored history) goes through the
same functions by feeding the stored open versions in front of the new runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.dedup import CHANGE_ORDER, latest


def _lead_end(keys: Sequence[str], order: Sequence[Column | str], start: str) -> Column:
    return F.lead(start).over(Window.partitionBy(*keys).orderBy(*order))


def timestamp_versions(runs: DataFrame, keys: Sequence[str], ts: str, run: str) -> DataFrame:
    """Versions by the timestamp strategy.

    ``runs`` has one row per (key, run). A row opens a new version when its
    key is new or its ``ts`` is greater than every earlier run's ``ts`` of the
    key; re-runs, equal and older rows change nothing. Returns the opening
    rows with ``valid_from`` (= ``ts``), ``valid_to`` (= next version's
    ``ts``) and ``is_current``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(run)
    prev = F.max(ts).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = runs.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col(ts) > F.col("_prev")))
    return (opened.drop("_prev")
                  .withColumn("valid_from", F.col(ts))
                  .withColumn("valid_to", _lead_end(keys, [run], "valid_from"))
                  .withColumn("is_current", F.col("valid_to").isNull()))


def merge_timestamp_versions(history: DataFrame | None, runs: DataFrame, keys: Sequence[str],
                             ts: str, run: str) -> DataFrame:
    """Apply new ``runs`` to a stored ``history`` (timestamp strategy).

    Closed versions are kept as they are; each key's open version is replayed
    ahead of the new runs, so it is closed exactly when a newer ``ts``
    arrives. ``history`` columns: the run columns minus ``run`` plus
    valid_from, valid_to, is_current.
    """
    keys = list(keys)
    if history is None:
        return timestamp_versions(runs, keys, ts, run).drop(run)
    payload = [c for c in runs.columns if c != run]
    closed = history.filter(~F.col("is_current"))
    open_rows = (history.filter(F.col("is_current")).select(*payload)
                        .withColumn("_old", F.lit(0)))
    new_rows = runs.select(*payload, run).withColumn("_old", F.lit(1))
    both = open_rows.withColumn(run, F.lit(None).cast(runs.schema[run].dataType)).unionByName(new_rows)
    order = [F.col("_old"), F.col(run)]
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.max(ts).over(w.rowsBetween(Window.unboundedPreceding, -1))
    versions = (both.withColumn("_prev", prev)
                    .filter(F.col("_prev").isNull() | (F.col(ts) > F.col("_prev")))
                    .withColumn("valid_from", F.col(ts))
                    .withColumn("valid_to", _lead_end(keys, order, "valid_from"))
                    .withColumn("is_current", F.col("valid_to").isNull())
                    .drop("_prev", "_old", run))
    return closed.unionByName(versions.select(*closed.columns))


def check_versions(runs: DataFrame, keys: Sequence[str], tracked: Sequence[str], run: str,
                   run_time: str) -> DataFrame:
    """Versions by the check strategy.

    ``runs`` has one row per (key, run). A row opens a version when its key is
    new or any ``tracked`` column differs null-safely from the key's previous
    run (which always equals the open version). ``valid_from`` is the run
    time; the next version's start closes it.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(run)
    first = F.lag(F.lit(1)).over(w).isNull()
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return (runs.withColumn("_open", first | changed).filter("_open").drop("_open")
                .withColumn("valid_from", F.col(run_time))
                .withColumn("valid_to", _lead_end(keys, [run], "valid_from"))
                .withColumn("is_current", F.col("valid_to").isNull()))


def versions_with_deletes(rows: DataFrame, keys: Sequence[str], ts: str, deleted: str) -> DataFrame:
    """Versions from one row per (key, ``ts``); deleted rows close the open version.

    Every row ends at the next row's ``ts``. Deleted rows are then removed,
    so a deletion closes the version before it and leaves the key closed until
    a later non-deleted row opens a new version.
    """
    keys = list(keys)
    return (rows.withColumn("valid_from", F.col(ts))
                .withColumn("valid_to", _lead_end(keys, [ts], "valid_from"))
                .filter(~F.coalesce(F.col(deleted), F.lit(False)))
                .withColumn("is_current", F.col("valid_to").isNull()))


def value_ranges(rows: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Collapse a per-key series of (``ts``, ``value``) into ranges of equal value.

    ``rows`` has one row per (key, ts). Consecutive equal values merge; each
    range starts at its first ``ts`` and ends where the next range starts.
    Adds ``first_<value>`` and ``last_<value>`` over the key's whole series.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(ts)
    starts = (rows.withColumn("_prev", F.lag(value).over(w))
                  .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(value))).drop("_prev"))
    ends = (rows.groupBy(*keys)
                .agg(F.min_by(value, ts).alias(f"first_{value}"), F.max_by(value, ts).alias(f"last_{value}")))
    return (starts.withColumn("valid_from", F.col(ts))
                  .withColumn("valid_to", _lead_end(keys, [ts], "valid_from"))
                  .withColumn("is_current", F.col("valid_to").isNull())
                  .join(ends, keys, "inner"))


def compare_snapshot(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], load: str) -> DataFrame:
    """``history`` after comparing its open versions with a whole ``snapshot``.

    ``snapshot`` has one row per key, and ``history`` its columns plus
    ``opened_by`` and ``closed_by``. A key whose values changed (NULL equals NULL)
    closes its version and opens the next; a key that is absent closes its
    version, so no deletion flag is needed; a new or returning key opens one.
    """
    columns = snapshot.columns
    stored, now = F.struct(*[F.col(f"h.{c}") for c in columns]), F.struct(*[F.col(f"s.{c}") for c in columns])
    same_key = reduce(and_, [F.col(f"h.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys])
    pairs = (history.filter("closed_by IS NULL").withColumn("here", F.lit(True)).alias("h")
                    .join(snapshot.withColumn("there", F.lit(True)).alias("s"), same_key, "full_outer")
                    .select("here", "there", stored.alias("stored"), now.alias("now"), "opened_by"))
    kept = F.col("here").isNotNull() & F.col("there").isNotNull() & F.col("stored").eqNullSafe(F.col("now"))
    old = pairs.filter("here").select("stored.*", "opened_by", F.when(~kept, F.lit(load)).alias("closed_by"))
    new = pairs.filter(F.col("there") & ~kept).select("now.*", F.lit(load).alias("opened_by"), F.lit(None).cast("string").alias("closed_by"))
    return history.filter("closed_by IS NOT NULL").unionByName(old).unionByName(new)


def current_over_runs(rows: DataFrame, keys: Sequence[str], run: str, order: Sequence[str] = CHANGE_ORDER) -> DataFrame:
    """Every row that was its key's current version after some run, with the one it replaced.

    Runs add their rows in ascending order, and a key's current version is the
    greatest so far, as in :func:`~mercato.operators.dedup.latest`. Returns
    ``run``, the keys, ``now`` and ``before`` (structs of all columns; NULL for the
    first). A key's window holds a row per run.
    """
    rest = [c for c in rows.columns if c not in order]
    per_run = latest(rows, [*keys, run], order).select(run, *[k for k in keys], F.struct(*order, *rest).alias("now"))
    earlier = Window.partitionBy(*keys).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    return (per_run.withColumn("before", F.max("now").over(earlier))
                   .filter(F.col("before").isNull() | (F.col("now") > F.col("before"))))
