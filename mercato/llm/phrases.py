"""Benchmark phrases found in documents through a positional inverted index."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import materialise

# ASCII characters other than digits and letters part words; everything beyond ASCII belongs to them.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rows of a table derived from the benchmark up to which it is broadcast (some tens of MB).
BROADCAST_ROWS = 500_000


# A posting keeps hashes of the words at these distances.
AROUND = (-2, -1, 1, 2)


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lower, BETWEEN_WORDS), lambda w: w != "")


def if_small(df: DataFrame) -> DataFrame:
    """``df`` (a written table), marked for broadcast if it has few rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def phrase_segments(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Stretches of the items' words that are searched as one: ``words, t1, o1, t2, o2, spare, ids``.

    Neighbouring windows with the same two rarest words in the training text form a
    segment. ``t1`` and ``t2`` are these words, ``o1`` and ``o2`` their places in it. The next
    two rarest words form ``spare`` segments in the same way: they find the windows in
    which one of the first two was changed. Equal segments are searched once, however often
    they occur in one item or in many.
    """
    ranked = (items.select("item", "ids", F.posexplode("words").alias("p", "term"))
                   .join(counts, "term", "left")
                   .groupBy("item", "ids").agg(F.sort_array(F.collect_list(
                       F.struct("p", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("all")))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0)))

    def with_pairs(s: Column) -> Column:
        words = F.slice("all", s + 1, F.lit(window))
        rarest = F.array_sort(F.transform(words, lambda w: F.struct(w["n"], w["p"], w["term"])))
        pairs = F.filter(F.array(F.slice(rarest, 1, 2), F.slice(rarest, 3, 2)), lambda pair: F.size(pair) > 0)
        return F.transform(pairs, lambda pair, i: F.struct(
            s.alias("start"), F.transform(words, lambda w: w["term"]).alias("words"), (i > 0).alias("spare"),
            pair[0]["p"].alias("p1"), F.element_at(pair, -1)["p"].alias("p2")))

    same_pair = (ranked.select("item", "ids", F.explode(F.flatten(F.transform(starts, with_pairs))).alias("w"))
                       .groupBy("item", "ids", "w.spare", "w.p1", "w.p2")
                       .agg(F.sort_array(F.collect_list(F.struct("w.start", "w.words"))).alias("windows")))
    added = F.transform(F.slice("windows", F.lit(2), F.size("windows")), lambda w: F.element_at(w["words"], -1))
    first = F.col("windows")[0]
    segments = same_pair.select("ids", "spare", F.concat(first["words"], added).alias("words"),
                                (F.col("p1") - first["start"]).alias("o1"), (F.col("p2") - first["start"]).alias("o2"))
    return (segments.groupBy("words", "spare", "o1", "o2").agg(F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
                    .select("*", F.col("words")[F.col("o1")].alias("t1"), F.col("words")[F.col("o2")].alias("t2")))


def positions(texts: DataFrame) -> DataFrame:
    """Every word of ``texts`` (doc, text) with its place and the words around it."""
    near = [f"near{i}" for i in range(len(AROUND))]
    shifted = [F.concat(F.array_repeat(F.lit(None).cast("string"), -k), "words") if k < 0
               else F.slice("words", F.lit(k + 1), F.size("words")) for k in AROUND]
    return (texts.select("doc", words_of(F.col("text")).alias("words"))
                 .select("doc", F.posexplode(F.arrays_zip("words", *[c.alias(n) for c, n in zip(shifted, near)])).alias("at", "w"))
                 .select("doc", "at", F.col("w")["words"].alias("term"), *[F.col("w")[n].alias(n) for n in near]))


def find_phrases(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: float = 0.8,
                 id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents with the benchmark phrases that occur in them.

    A phrase is any ``window`` consecutive words of an item, or the whole item
    if it is shorter. Returns ``docs`` with

    - ``n_words``: words of the document;
    - ``phrases``: (start, end, items) of every exact occurrence;
    - ``near_phrases``: the same for windows that agree in at least ``near`` of all words,
      but not in all. Those with one changed word are all found; with more, the two
      rarest words or the next two must be in place, and a word near each of them.

    Columns of these names in ``docs`` are replaced.

    The index stores a posting (word, document, place) for every occurrence of
    the words that are among the four rarest of some window. The postings of the
    rarest word, moved by its place in its segment (see :func:`phrase_segments`), give the
    places where the segment could begin. Those with none of the four words around it in
    place are left out at once: a window with one changed word has at least one of them.
    The rest are intersected with the moved postings of the second word, and only the
    segment's own windows are then compared word by word.
    So a word that a document or an item repeats thousands of times costs no more than others.
    A phrase that lies in several segments can be listed more than once.

    NULL and blank texts have no words and match nothing. Repeated rows each get
    their matches, and items with equal words are searched once. Items without
    an id are matched but not named. No items give no matches.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    items = materialise(spark, benchmark.select(F.col(item_col).alias("id"), words_of(F.col(item_text_col)).alias("words"))
                        .filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
                        .withColumn("item", F.monotonically_increasing_id()), "phrases", "items")
    terms = materialise(spark, items.select(F.explode("words").alias("term")).distinct(), "phrases", "terms")
    counts = keyed.select(F.explode(words_of(F.col("text"))).alias("term")).join(if_small(terms), "term").groupBy("term").agg(
        F.count("*").alias("n"))
    segments = materialise(spark, phrase_segments(items, counts, window).withColumn("segment", F.monotonically_increasing_id()),
                           "phrases", "segments")
    indexed = materialise(spark, segments.select(F.explode(F.array("t1", "t2")).alias("term")).distinct(), "phrases", "indexed")
    postings = materialise(spark, positions(keyed)
                           .join(if_small(indexed), "term")
                           .select("doc", "at", "term", *[F.hash(f"near{i}").alias(f"near{i}") for i in range(len(AROUND))]), "phrases", "postings")

    def begins(term: str, offset: str) -> DataFrame:
        around = [F.get("words", F.col(offset) + k) for k in AROUND]
        moved = segments.select("segment", F.col(term).alias("term"), F.col(offset).alias("offset"), (F.size("words") == 1).alias("agrees"),
                                *[F.hash(w).alias(f"own{i}") for i, w in enumerate(around)])
        agrees = F.col("agrees")
        for i in range(len(AROUND)):
            agrees = agrees | (F.col(f"near{i}") == F.col(f"own{i}"))
        return postings.join(if_small(moved), "term").filter(agrees).select("doc", "segment", (F.col("at") - F.col("offset")).alias("begin"))

    places = (begins("t1", "o1").join(begins("t2", "o2"), ["doc", "segment", "begin"], "left_semi")
              .groupBy("doc", "segment").agg(F.collect_set("begin").alias("begins"))
              .join(if_small(segments.select("segment", "words", "spare", "ids")), "segment")
              .groupBy("doc").agg(F.collect_list(F.struct("begins", "words", "spare", "ids")).alias("places")))

    def agreement(place: Column, begin: Column, s: Column) -> Column:
        same = F.zip_with(F.slice("doc_words", begin + s + 1, F.lit(window)),
                          F.slice(place["words"], s + 1, F.lit(window)), lambda a, b: a.eqNullSafe(b))
        return F.size(F.filter(same, lambda x: x))

    def windows(place: Column, begin: Column) -> Column:
        length = F.least(F.size(place["words"]), F.lit(window))
        starts = F.filter(F.sequence(F.lit(0), F.size(place["words"]) - length),
                          lambda s: (begin + s >= 0) & (begin + s + length <= F.size("doc_words")))
        return F.transform(starts, lambda s: F.struct(
            (begin + s).alias("start"), (begin + s + length).alias("end"), place["ids"].alias("items"), place["spare"].alias("spare"),
            (agreement(place, begin, s) / length).alias("share")))

    found = (docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(id_col, text_col).alias("doc"))
                 .join(places, "doc", "left")
                 .withColumn("doc_words", words_of(F.col("row")[text_col]))
                 .withColumn("windows", F.flatten(F.transform(
                     "places", lambda place: F.flatten(F.transform(place["begins"], lambda begin: windows(place, begin)))))))

    def matched(test) -> Column:
        hits = F.transform(F.filter("windows", test), lambda w: F.struct(w["start"], w["end"], w["items"]))
        return F.coalesce(hits, F.array().cast("array<struct<start:int,end:int,items:array<" + item_type + ">>>"))

    item_type = benchmark.schema[item_col].dataType.simpleString()
    new = {"n_words": F.size("doc_words").cast("long"), "phrases": matched(lambda w: (w["share"] == 1) & ~w["spare"]),
           "near_phrases": matched(lambda w: (w["share"] >= near) & (w["share"] < 1))}
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new],
                        *[v.alias(k) for k, v in new.items()])


def covered_words(phrases: Column) -> Column:
    """How many words lie inside at least one of the (start, end) phrases."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(phrases), start, lambda seen, p: F.struct(
        F.greatest(seen["reach"], p["end"]).alias("reach"),
        (seen["n"] + F.greatest(p["end"] - F.greatest(p["start"], seen["reach"]), F.lit(0))).alias("n")), lambda s: s["n"])
