"""CSV files with line breaks inside values, read in parts.

Spark's CSV reader takes such a file whole, in one task, since a line's end may lie
inside a quoted value. Here Spark reads the files as lines, in parts of bounded size. A
first pass finds the parts that begin inside a value; then each part gives the records
that begin in it, and Spark's CSV parser takes them one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.csv_landing import CSV_OPTIONS

PART_BYTES = 64 << 20
# A line that begins outside of quotes and ends inside a quoted value: whole fields, each with its comma, then an open one.
OPEN = r'^(?:(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*)?,)*"(?:[^"]|"")*$'

Part = tuple[int, int]  # a file's hash and the part's first byte


def read_lines(spark: SparkSession, files: Sequence[str], part_bytes: int) -> DataFrame:
    """Lines as bytes, with the file's hash and the first byte of the part that they are from."""
    fixed = spark.newSession()  # its settings make the parts depend on the files alone, so each pass has the same ones
    fixed.conf.set("spark.sql.files.maxPartitionBytes", str(part_bytes))
    fixed.conf.set("spark.sql.files.minPartitionNum", "1")
    return fixed.read.option("lineSep", "\n").text(list(files)).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("line"))


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Part, pa.Array]]:
    """Consecutive lines of one part."""
    for batch in batches:
        file, start = (batch.column(i).to_numpy() for i in (0, 1))
        cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1).tolist(), len(file)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield (int(file[a]), int(start[a])), batch.column(2).slice(a, b - a)


def line_ends(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line ends inside a value: if it begins outside of one, and if it begins inside."""
    quoted = pc.binary_join_element_wise(pa.scalar(b'"'), lines, pa.scalar(b""))
    return tuple(pc.match_substring_regex(x, OPEN).to_numpy(zero_copy_only=False) for x in (lines, quoted))


def inside_after(ends: tuple[np.ndarray, np.ndarray], inside: bool) -> np.ndarray:
    """Whether a value is open after each line, if ``inside`` tells so for the place before the first."""
    outer, inner = ends
    turns = np.cumsum(outer & ~inner) % 2 == 1
    # The latest line after which the state is the same however it began.
    known = np.maximum.accumulate(np.where(outer == inner, np.arange(len(outer)), -1))
    return np.where(known >= 0, outer[known] ^ turns[known], inside) ^ turns


def part_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part whether it ends inside a value, for both ways in which it may begin."""
    found: dict[Part, tuple[bool, bool]] = {}
    for part, lines in by_part(batches):
        ends = line_ends(lines)
        found[part] = tuple(bool(inside_after(ends, state)[-1]) for state in found.get(part, (False, True)))
    if found:
        yield pa.RecordBatch.from_pylist([{"file": f, "start": s, "outer": a, "inner": b} for (f, s), (a, b) in found.items()])


def begin_inside(lines: DataFrame) -> dict[Part, bool]:
    """Whether each part begins inside a value."""
    begins, file, inside = {}, None, False
    ends = lines.mapInArrow(part_ends, "file long, start long, outer boolean, inner boolean").collect()
    for part in sorted(ends, key=lambda part: (part.file, part.start)):
        inside = inside and part.file == file
        begins[part.file, part.start], file = inside, part.file
        inside = part.inner if inside else part.outer
    return begins


def first_lines(lines: DataFrame, begins: Mapping[Part, bool]) -> dict[Part, bytes]:
    """For parts that end inside a value: the rest of that record, from the parts after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closed = set()
        for part, values in by_part(batches):
            if begins[part] and part not in closed:
                open_after = inside_after(line_ends(values), True)
                n = len(values) if open_after.all() else int(open_after.argmin()) + 1
                if not open_after.all():
                    closed.add(part)
                yield pa.RecordBatch.from_pylist([{"file": part[0], "start": part[1], "text": b"\n".join(values.slice(0, n).to_pylist()),
                                                   "closed": part in closed}])

    parts, rest = sorted(begins), {}
    if any(begins.values()):
        texts: dict[Part, list] = {}
        cut = lines.filter(F.col("start").isin(sorted({start for (_, start), inside in begins.items() if inside})))
        for row in cut.mapInArrow(run, "file long, start long, text binary, closed boolean").toLocalIterator():
            texts.setdefault((row.file, row.start), []).append(row)
        for part, after in reversed(list(zip(parts, parts[1:]))):
            if begins[after]:
                text = b"\n".join(bytes(row.text) for row in texts[after])
                # A value may reach over a whole part.
                rest[part] = text if texts[after][-1].closed or after not in rest else text + b"\n" + rest[after]
    return rest


def read_records(spark: SparkSession, files: Sequence[str], names: Sequence[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """Columns ``names`` of CSV files in the export format as text. Each file's first line is its header.

    Lines end with a line feed, or a carriage return and a line feed.
    """
    lines = read_lines(spark, files, part_bytes)
    begins = begin_inside(lines)
    rest = first_lines(lines, begins)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, inside, skip, record = None, False, False, []

        def last() -> list[bytes]:
            return [b"\n".join([*record, rest[now]] if now in rest else record)] if record else []

        for part, values in by_part(batches):
            done = []
            if part != now:
                done, record = last(), []
                now, inside = part, begins[part]
                skip = inside  # the part before has that record
                if part[1] == 0:
                    if b"\r" in values[0].as_py().removesuffix(b"\r"):
                        raise ValueError("lines end with a carriage return alone")
                    values = values.slice(1)
            if len(values):
                open_after = inside_after(line_ends(values), inside)
                if inside or open_after.any():
                    for line, is_open in zip(values.to_pylist(), open_after.tolist()):
                        if not skip:
                            record.append(line)
                        if not is_open:
                            if record:
                                done.append(b"\n".join(record))
                            record, skip = [], False
                    values = values.slice(0, 0)
                inside = bool(open_after[-1])
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([pa.array(done, values.type), values])], ["record"])
        yield pa.RecordBatch.from_arrays([pa.array(last(), pa.binary())], ["record"])

    columns = ", ".join("`{}` string".format(name.replace("`", "``")) for name in names)
    record = F.regexp_replace(F.col("record").cast("string"), "\r\\z", "")
    records = lines.mapInArrow(run, "record binary").select(record.alias("record")).filter("record != ''")
    return records.select(F.from_csv("record", columns, CSV_OPTIONS | {"lineSep": "\n"}).alias("r")).select("r.*")
