"""Mix the sources of a corpus to target weights, exactly and repeatably.

Every document gets a key from a hash of its id. Within a source, documents stand in the
order of their keys, cut into key ranges; the word counts of the ranges give each range
its offset, so prefix sums need no task that sees a whole source. A source is taken in
whole epochs and then up to the exact word at which its budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from adpulse.llm.text import WORD_PATTERN, read_corpus, stored

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
#: A source is used at most so many times.
MAX_EPOCHS = 3


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to a table of one row per source (source, source_size).

    The targets share the sum of all sizes by weight. A target stops at ``max_epochs``
    times its source's size and the excess goes to the other sources by weight.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    # Sources reach their caps in the order of cap / weight. With the first k of them
    # capped, the others get `level` words per unit of weight; the highest level is the one
    # at which nothing is left over.
    order = W.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("level", left / weight_left)
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return rows.withColumn("target", target).drop("weight", "cap", "level")


def mix_sources(
    docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Every row of ``docs`` (doc_id, source, ...) as ``doc``, with size, source_size, target and taken.

    ``size`` is the number of words of a row. ``doc`` is a struct of all columns, so none can clash. taken is the number of words
    that the mix takes of the document, repeats counted: at most ``max_epochs`` times its
    size, and over a source exactly its target, rounded. Only the document at which the
    budget ends is taken in part. Null and wordless texts have size 0 and are never taken;
    a null source is a source of its own, the last; repeated rows are taken one by one.
    """
    key = F.xxhash64(F.col("doc.doc_id"))
    # As many key ranges as rows in a range: neither side of the prefix sum gets large.
    ranges = F.lit(max(1, round(docs.count() ** 0.5)))
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size")).select(
        "doc",
        "size",
        F.coalesce(F.concat(F.lit("="), F.col("doc.source").cast("string")), F.lit("")).alias("of"),
        key.alias("key"),
        F.floor((key / F.lit(2.0**64) + 0.5) * ranges).alias("range"),
    )
    sums = rows.groupBy("of", "range").agg(F.sum("size").alias("range_size"))
    sources = sums.groupBy("of").agg(F.sum("range_size").alias("source_size"))
    named = sources.withColumn("source", F.when(F.col("of") != "", F.expr("substring(of, 2)")))
    targets = source_targets(named, weights, max_epochs).select("of", "source_size", "target")
    lower = W.partitionBy("of").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    offsets = sums.select("of", "range", F.coalesce(F.sum("range_size").over(lower), F.lit(0)).alias("offset"))
    earlier = W.partitionBy("of", "range").orderBy("key", "doc.doc_id", "size").rowsBetween(W.unboundedPreceding, -1)
    within = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    placed = rows.withColumn("within", within).join(offsets.join(targets, "of"), ["of", "range"])
    epochs = F.floor(F.round("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round("target") - epochs * F.col("source_size")
    part = F.least(F.greatest(rest - F.col("offset") - F.col("within"), F.lit(0)), F.col("size"))
    return placed.select(
        "doc", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = read_corpus(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", n_words(F.col("text")).alias("n")))
    return mix_sources(sized, F.col("n")).select("doc.doc_id", "size", "source_size", "target", "taken")


def write_out_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: each document once per epoch that takes it, numbered in ``epoch``.

    An ``epoch`` that the documents have from an earlier mix is replaced. The copy at which a source's budget ends is cut after its last word taken.
    """
    mixed = mix_sources(docs, n_words(F.col("text")), weights).where("taken > 0")
    copies = F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int")))
    rows = mixed.select("doc", "size", "taken", copies.alias("epoch"))
    words = F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size"))
    cut = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(f"({WORD_PATTERN})")), 1, words.cast("int")), " ")
    text = F.when(words < F.col("size"), cut).otherwise(F.col("doc.text"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast("long")
    return rows.select(*(v.alias(c) for c, v in columns.items() if c.lower() != "epoch"), "epoch")
