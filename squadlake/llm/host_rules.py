"""Quality rules for documents and for the hosts they come from, in DataFrame operations only.

Each document is judged by its own figures. A host whose documents fail far more often than those of
other hosts is then rejected as a whole: its failure rate is shrunk towards the mean rate of all hosts
with a beta prior fitted to them, so that a host with a few documents isn't rejected by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.text import SPACE_CHARS, SPACES, split_words, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.5


def document_figures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Figures of each document: one row for each row of ``docs`` with doc_id, host and

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (``#*$%&|<>``),
    * ``n_dup_lines``: lines with a word that equal an earlier line,
    * ``n_repeat_words``: words inside three-word windows that occur twice or more in the text.

    NULL texts have no words and no lines. All figures come from arrays inside the row, so neither
    repeated rows nor very long texts move data between tasks.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.col(host).alias("host"), text.alias("text"), split_words(text).alias("words"))
    n = F.size("words")
    windows = F.when(
        n >= 3,
        F.transform(
            F.arrays_zip(
                F.slice("words", F.lit(1), n - 2).alias("a"),
                F.slice("words", F.lit(2), n - 2).alias("b"),
                F.slice("words", F.lit(3), n - 2).alias("c"),
            ),
            lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i")),
        ),
    )
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    rows = rows.select(
        "doc_id",
        "host",
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.sort_array(F.coalesce(windows, F.array().cast("array<struct<h:bigint,i:int>>"))).alias("windows"),
    )
    # Equal windows stand side by side after the sort.
    repeated = F.filter(
        "windows",
        lambda w, k: F.coalesce(F.get("windows", k - 1)["h"] == w["h"], F.lit(False))
        | F.coalesce(F.get("windows", k + 1)["h"] == w["h"], F.lit(False)),
    )
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct((i + 3).alias("end"), (s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n")),
        lambda s: s["n"],
    )
    return rows.select(
        "doc_id",
        "host",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def host_verdicts(judged: DataFrame, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Failure rate of each host (columns ``host`` and boolean ``base_failed`` in), shrunk, and verdict.

    The beta prior takes its mean from all documents and its weight from the spread of the hosts' own
    rates (method of moments). Without spread the prior outweighs every host.
    """
    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    prior = hosts.agg(
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"), F.var_pop(F.col("n_failed") / F.col("n_docs")).alias("spread")
    ).select(
        "mean",
        F.when(F.col("spread") > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0)))
        .otherwise(F.lit(1e9))
        .alias("weight"),
    )
    rate = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select("host", rate.alias("host_rate"), (rate > max_rate).alias("host_failed"))


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    max_host_rate: float = MAX_HOST_RATE,
) -> DataFrame:
    """Figures, own verdict, host's rate and final verdict of each row of ``docs``.

    A document fails by itself with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of its words in repeated windows. ``kept`` is false for these and
    for all documents of a rejected host. Documents without a host are judged by themselves.
    """
    judged = stored(
        document_figures(docs, host).withColumn(
            "base_failed",
            (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        ),
        "document-figures",
    )
    return judged.join(host_verdicts(judged, max_host_rate), "host", "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    )
