"""Removal of lines that many documents share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), ascii_uppercase, ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines found in ``min_docs`` or more documents, except from the
    document with the smallest id that holds them.

    Returns ``docs`` with the text rebuilt from its remaining lines, and
    ``n_lines`` (before dropping) and ``n_dropped``; columns of these names in
    ``docs`` are replaced. Lines are compared by :func:`line_key`; keys shorter
    than ``min_chars`` characters always stay.

    Lines travel as 128-bit hashes, never as text, and each hash is reduced
    before and after its shuffle, so a line in a third of all documents is no
    heavier than others.

    A NULL or empty text is one empty line and comes back empty. A document
    without an id neither counts nor loses lines. Rows with the same id count
    as one document, and each loses its own lines only.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
        F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("lines"))
    keyed = (rows.filter(F.col("id").isNotNull())
                 .select("id", "version", F.posexplode("lines").alias("line", "value"))
                 .select("id", "version", "line", line_key(F.col("value")).alias("key"))
                 .filter(F.char_length("key") >= min_chars)
                 .select("id", "version", "line", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (keyed.groupBy("h1", "h2")
                   .agg(F.min("id").alias("first"), F.count_distinct("id").alias("n"))
                   .filter(F.col("n") >= min_docs).drop("n"))
    dropped = (keyed.join(shared, ["h1", "h2"]).filter(F.col("id") != F.col("first"))
                    .groupBy("id", "version").agg(F.sort_array(F.collect_set("line")).alias("dropped")))
    n = F.coalesce(F.size("dropped"), F.lit(0))
    # The lines between one dropped line and the next, which keeps the work linear in the document.
    edges = F.concat(F.array(F.lit(-1)), F.coalesce("dropped", F.array().cast("array<int>")), F.array(F.size("lines")))
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.flatten(F.zip_with(
        F.slice("edges", F.lit(1), n + 1), F.slice("edges", F.lit(2), n + 1),
        lambda a, b: F.slice("lines", a + 2, b - a - 1))))
    joined = rows.join(dropped, ["id", "version"], "left").withColumn("edges", edges)
    new = {text_col: F.array_join(kept, "\n"), "n_lines": F.size("lines").cast("long"),
           "n_dropped": F.greatest(n, F.lit(0)).cast("long")}
    return joined.select(*[new.pop(c).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns],
                         *[v.alias(k) for k, v in list(new.items())])
