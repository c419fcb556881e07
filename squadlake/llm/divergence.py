"""Compares the vocabularies of sources: how far their term frequencies lie apart, and which terms stand out.

Only terms that enough documents of a language hold count. They are found by prefixes, as most terms are
rare: documents are counted for the first bytes of their terms, prefixes that too few hold are discarded,
and the terms left are told apart by more and more of their bytes. A term is never counted unless its
prefixes are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from squadlake.llm.arrow_text import batch_parts
from squadlake.llm.terms import LETTERS, arrow_terms
from squadlake.llm.text import stored

MIN_DOCUMENTS = 10
TOP_TERMS = 10
PREFIX_BYTES = (2, 4, 7)
WHOLE = 0  # stands for terms of any length
_SCALE = 10**9


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct whole numbers in order. Sorting takes a fraction of the time of ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _term_counts(docs: DataFrame) -> DataFrame:
    """Counts of each part of the documents: for every language and prefix the documents that hold it (level:
    its number of bytes), and for every source and whole term also the occurrences (level ``WHOLE``)."""
    schema = "level int, lang string, source string, term binary, n_docs long, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in batch_parts(batch.column("text")):
                terms, begins = arrow_terms(texts, LETTERS)
                coded = terms.dictionary_encode()
                groups = {c: batch.column(c).slice(at, len(texts)).dictionary_encode() for c in ("lang", "source")}
                lang, source = (g.indices.to_numpy(zero_copy_only=False).astype(np.int64) for g in groups.values())
                n_sources, whole = len(groups["source"].dictionary), coded.dictionary.cast(pa.large_binary())
                doc = np.repeat(np.arange(len(texts)), np.diff(begins))
                held, times = np.unique(doc * len(whole) + coded.indices.to_numpy(zero_copy_only=False), return_counts=True)
                doc, term = np.divmod(held, max(1, len(whole)))
                for level in (WHOLE, *PREFIX_BYTES):
                    if level == WHOLE:
                        names, of_doc, of_term, n = whole, doc, term, times
                    else:
                        prefixes = pc.binary_slice(whole, 0, level).dictionary_encode()
                        names = prefixes.dictionary
                        of_doc, of_term = np.divmod(_distinct(doc * len(names) + prefixes.indices.to_numpy(zero_copy_only=False)[term]), max(1, len(names)))
                        n = np.zeros(len(of_doc), np.int64)
                    group = lang[of_doc] * n_sources + (source[of_doc] if level == WHOLE else 0)
                    keys, place, n_docs = np.unique(group * len(names) + of_term, return_inverse=True, return_counts=True)
                    group, name = np.divmod(keys, max(1, len(names)))
                    columns = [
                        pa.array(np.full(len(keys), level, np.int32)), groups["lang"].dictionary.take(pa.array(group // max(1, n_sources))),
                        groups["source"].dictionary.take(pa.array(group % max(1, n_sources))), names.take(pa.array(name)).cast(pa.binary()),
                        pa.array(n_docs.astype(np.int64)), pa.array(np.bincount(place, n, len(keys)).astype(np.int64)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.mapInArrow(count, schema)


def frequent_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """Terms (lang, term) that at least ``min_documents`` documents of the language hold.

    Whole terms are most of the rows; they are looked up by hash, so that they needn't be sorted.
    """
    kept = None
    for level in (*PREFIX_BYTES, WHOLE):
        rows = counts.where(F.col("level") == level).select("lang", "term", "n_docs")
        if kept is not None:
            kept = kept.withColumnRenamed("term", "prefix")
            rows = rows.withColumn("prefix", F.substring("term", 1, shorter))
            rows = rows.join(kept.hint("shuffle_hash") if level == WHOLE else kept, ["lang", "prefix"], "left_semi")
        rows = rows.groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= min_documents)
        kept, shorter = stored(rows.drop("n_docs"), "frequent-prefixes"), level
    return kept


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """A term's smoothed share of all occurrences in billionths, at least 1; whole numbers of any size."""
    whole = lambda x: x.cast("decimal(19,0)")
    parts = F.lit(_SCALE).cast("decimal(10,0)") * whole(count + 2)
    return F.call_function("div", parts, whole(total + 2 * n_terms)) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _numbered_sources(docs: DataFrame, counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every (lang, source) with the occurrences of kept terms, ``total``, and its language's terms, ``n_terms``."""
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    return groups.na.fill(0, ["total", "n_terms"])


def _source_pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language, summed over all kept terms.

    Each term's row has the shares of all sources of its language in one order.
    """
    share = _share(F.lit(0), F.col("total"), F.col("n_terms"))
    langs = groups.withColumn("none", F.when(F.col("n_terms") > 0, share)).groupBy("lang", "n_terms").agg(
        F.sort_array(F.collect_list(F.struct("source", "total", "none"))).alias("sources")
    )
    by_term = counts.groupBy("lang", "term").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
    shares = F.transform(
        "sources",
        lambda s: F.when(F.map_contains_key("counts", s["source"]), _share(F.col("counts")[s["source"]], s["total"], F.col("n_terms"))).otherwise(s["none"]),
    )
    rows = by_term.join(langs, "lang").select("lang", F.explode(F.array(shares)).alias("shares"))
    rows = rows.select("lang", "shares", F.posexplode("shares").alias("a", "p"))
    later = F.slice("shares", F.col("a") + 2, F.size("shares"))
    rows = rows.select("lang", "a", "p", F.posexplode(later).alias("b", "q")).withColumn("b", F.col("a") + F.col("b") + 1)
    sums = rows.groupBy("lang", "a", "b").agg(F.sum(_apart(F.col("p"), F.col("q"))).alias("value"))
    every = langs.select("lang", "sources", F.posexplode("sources").alias("a", "one"))
    every = every.select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other")).where("a != b")
    both = sums.unionByName(sums.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    return every.join(both, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0).cast("long")).alias("value")
    )


def _outstanding_terms(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Terms that a source has more often than its language."""
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n")).join(langs, "lang")
    rows = counts.join(groups, ["lang", "source"]).join(of_lang, ["lang", "term"])
    rows = rows.withColumn("p", _share(F.col("n"), F.col("total"), F.col("n_terms")))
    rows = rows.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms"))).where("p > q")
    return rows.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of the sources of each language: lang, source, part, item, value, rank.

    ``docs`` has text, lang and source; NULL counts as ''. Terms are runs of letters (and characters
    outside ASCII), with A-Z lower-cased; those in fewer than ``min_documents`` documents of a language
    are left out. Part ``pair`` ranks the other sources of the language by their divergence, a symmetric
    chi-square distance of smoothed shares in billionths, over all terms. Part ``term`` lists the
    ``top_terms`` terms that add most to the source's divergence from its language as a whole and are more
    frequent in it. Repeated rows count each. A source alone in its language has no pairs. The result has
    a row for every two sources of a language, so sources must be few enough for that.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(_term_counts(docs), "term-counts")
    terms = frequent_terms(counts, min_documents)
    kept = counts.where(F.col("level") == WHOLE).join(terms.hint("shuffle_hash"), ["lang", "term"], "left_semi")
    kept = stored(kept.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "kept-terms")
    groups = stored(_numbered_sources(docs, kept, terms), "source-sizes")
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(groups, kept).withColumn("rank", F.row_number().over(ranked))
    terms = _outstanding_terms(groups, kept).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    return pairs.unionByName(terms)
