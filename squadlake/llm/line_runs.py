"""Removes repeated runs of lines, in DataFrame operations only.

All texts form one sequence of line numbers, and a suffix begins at every line. Prefix doubling ranks
the suffixes by their first line, then by 2, 4, 8 ... lines: two suffixes share a rank if those lines
are equal, so a rank stands for an interval of the suffix array with that common prefix. (A rank is the
first place of its interval rather than its number in alphabetical order, which spares a global sort.)
Two overlapping ranks identify a run of any length. A run is removed wherever it has occurred before,
if it has enough words; shorter common lines stay.

Only lines that occur more than once take part, and doubling ends when a run must hold enough words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from squadlake.llm.text import SPACE_CHARS, count_words, numbered, stored

MIN_RUN_WORDS = 50


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines with words that occur more than once.

    Columns: doc, i (number among the text's lines with words), at (among all its lines), words and
    rank, the first place with the same line.
    """
    lines = F.filter(
        F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(at.alias("at"), line.alias("line"))),
        lambda x: F.btrim(x["line"], F.lit(SPACE_CHARS)) != "",
    )
    doc = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row").alias("doc")
    rows = docs.select(doc, F.posexplode(lines).alias("i", "l"))
    mark = F.struct(F.xxhash64("l.line"), F.hash("l.line"), F.length("l.line")).alias("mark")
    rows = stored(rows.select("doc", "i", "l.at", count_words(F.col("l.line")).alias("words"), mark), "lines")
    classes = rows.groupBy("mark").agg(F.min(F.struct("doc", "i")).alias("rank"), F.count("*").alias("n"))
    # Both sides of the join come straight from storage, so that Spark can split the rows of a very common line.
    classes = stored(classes.where("n > 1").drop("n"), "line-classes")
    return stored(rows.join(classes, "mark").drop("mark"), "repeated-lines")


def _runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest run of at least ``min_words`` words that begins, and that ends, at each line.

    Runs (doc, first, last, n_lines) stay inside stretches of repeated lines. Together they cover every
    line of every longer run.
    """
    lines = lines.withColumn("stretch", F.col("i") - F.row_number().over(Window.partitionBy("doc").orderBy("i")))
    group = Window.partitionBy("doc", "stretch")
    so_far = group.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("through", F.sum("words").over(so_far)).withColumn("before", F.col("through") - F.col("words"))
    after = F.min("i").over(group.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    ahead = F.max("i").over(group.orderBy("through").rangeBetween(Window.unboundedPreceding, -min_words))
    last = F.when(after.isNotNull(), after - 1).when(
        F.max("through").over(group) - F.col("before") >= min_words, F.max("i").over(group)
    )
    first = F.when(ahead.isNotNull(), ahead + 1).when(F.col("through") >= min_words, F.min("i").over(group))
    lines = lines.select("doc", "i", last.alias("last"), first.alias("first"))
    begins = lines.select("doc", F.col("i").alias("first"), "last").where("last is not null")
    ends = lines.select("doc", "first", F.col("i").alias("last")).where("first is not null")
    return begins.unionByName(ends).distinct().withColumn("n_lines", F.col("last") - F.col("first") + 1)


def _doubled(ranks: DataFrame, length: int) -> DataFrame:
    """Ranks by twice as many lines, from ranks (doc, i, rank) by ``length`` lines."""
    ahead = Window.partitionBy("doc").orderBy("i").rangeBetween(length, length)
    pairs = ranks.withColumn("next", F.first("rank").over(ahead)).where("next is not null")
    classes = pairs.groupBy("rank", "next").agg(F.min(F.struct("doc", "i")).alias("both"), F.count("*").alias("n"))
    return pairs.join(classes.where("n > 1"), ["rank", "next"]).select("doc", "i", F.col("both").alias("rank"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Lines to remove from ``docs`` (doc_id, text, _row): spans (_row, first, last), merged within a text."""
    lines = _repeated_lines(docs)
    runs = stored(_runs(lines, min_words), "line-runs")
    longest = runs.agg(F.max("n_lines")).first()[0] or 1
    levels = [lines.select("doc", "i", "rank")]
    while 2 ** len(levels) <= longest:
        levels.append(stored(_doubled(levels[-1], 2 ** (len(levels) - 1)), "line-ranks"))
    ranks = reduce(DataFrame.unionByName, [r.withColumn("level", F.lit(k)) for k, r in enumerate(levels)])
    runs = runs.withColumn("level", F.floor(F.log2("n_lines") + 1e-9).cast("int"))
    runs = (
        runs.join(ranks.select("doc", "level", F.col("i").alias("first"), F.col("rank").alias("head")), ["doc", "level", "first"])
        .withColumn("i", F.col("last") + 1 - F.expr("shiftleft(1, level)"))
        .join(ranks.select("doc", "level", "i", F.col("rank").alias("tail")), ["doc", "level", "i"])
    )
    same = ["n_lines", "head", "tail"]
    classes = runs.groupBy(same).agg(F.min(F.struct("doc", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = runs.join(classes, same).where(F.struct("doc", "first") != F.col("origin")).select("doc", "first", "last")
    place = lines.select("doc", "i", "at")
    spans = (
        later.join(place.withColumnRenamed("i", "first").withColumnRenamed("at", "begin"), ["doc", "first"])
        .join(place.withColumnRenamed("i", "last").withColumnRenamed("at", "end"), ["doc", "last"])
        .select("doc", "begin", "end")
    )
    in_order = Window.partitionBy("doc").orderBy("begin", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.coalesce((F.col("begin") > reach + 1).cast("int"), F.lit(1)))
    spans = spans.withColumn("span", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return spans.groupBy("doc", "span").agg(F.min("begin").alias("first"), F.max("end").alias("last")).select("doc._row", "first", "last")


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines taken out of ``text``, and ``_n_removed`` lines.

    A run repeats if the same lines, with at least ``min_words`` words together, stand in another place,
    in the same text or another. The copy in the smallest doc_id stays (the first stored among repeated
    rows; NULL ids come last). Lines without words neither make nor break a run and go with the lines
    around them. Texts that lose all lines become empty; NULL texts stay NULL.
    """
    docs = numbered(docs)
    spans = repeated_runs(docs.select("doc_id", "text", "_row"), min_words)
    spans = spans.groupBy("_row").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("_spans"), F.sum(F.col("last") - F.col("first") + 1).alias("_n_removed")
    )
    joined = docs.join(spans, "_row", "left").withColumn("_lines", F.when(F.col("_spans").isNotNull(), F.split("text", "\n", -1)))

    def piece(k):
        begin = F.when(k == 0, 0).otherwise(F.get("_spans", k - 1)["last"] + 1)
        end = F.when(k == F.size("_spans"), F.size("_lines")).otherwise(F.get("_spans", k)["first"])
        return F.slice("_lines", begin + 1, end - begin)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("_spans")), piece)), "\n")
    return joined.withColumns(
        {"text": F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept), "_n_removed": F.coalesce("_n_removed", F.lit(0).cast("long"))}
    ).drop("_row", "_spans", "_lines")
