"""Drop lines that recur across documents, also where a field in them varies.

Lines are compared with every run of digits written as 0. A line that enough documents hold
is boilerplate. To find variable fields, a line is put into a leaf of a fixed-depth tree by
its number of tokens and its first tokens. Its template is made of most of the tokens behind
those: the ones that the most documents of the leaf have in the same place. A template that
enough documents hold is boilerplate too. Boilerplate stays in the document with the smallest
doc_id and is dropped from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import read_corpus, stored

#: Tokens that lead to a leaf, after the number of tokens.
DEPTH = 3
#: A line or template in so many documents is boilerplate.
MIN_DOCS = 10
#: Shorter lines without a letter are brackets, rules or page numbers, which recur by chance.
MIN_TOKENS = 4
#: Share of the tokens behind the leading ones that a template fixes.
SIMILARITY = 0.6
#: With fewer tokens, a template would fix all of them.
TEMPLATE_TOKENS = DEPTH + 3
#: Leaves are told apart by so many marks where lines are read a second time.
LEAF_MARKS = 1 << 18


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, "[0-9]+", "0")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, plain): the distinct lines of each row, digits written as 0."""
    return docs.select("doc_id", F.explode(F.array_distinct(F.split(_plain(F.col("text")), "\n"))).alias("plain"))


def recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """(doc_id, line) of what to drop: xxhash64 of each recurring line, digits written as 0."""
    plain = F.col("plain")
    n_tokens = F.octet_length(plain) - F.octet_length(F.replace(plain, F.lit(" "), F.lit(""))) + 1
    place = F.xxhash64(n_tokens, F.substring_index(plain, " ", DEPTH))
    leaf = F.when(n_tokens >= TEMPLATE_TOKENS, place).otherwise(F.xxhash64(plain)).alias("leaf")
    found = _lines(docs).where((n_tokens >= MIN_TOKENS) | plain.rlike(r"\p{L}"))
    found = found.where("doc_id is not null").select("doc_id", leaf, F.xxhash64(plain).alias("line"))
    placed = stored(found.distinct())

    variants = placed.groupBy("leaf", "line").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
    leaves = variants.groupBy("leaf").agg(F.sum("n_docs").alias("leaf_docs"), F.count("*").alias("n_variants"))
    variants = stored(variants.join(leaves.where(F.col("leaf_docs") >= min_docs), "leaf"))
    equal = variants.where(F.col("n_docs") >= min_docs).select("line", F.col("first_id").alias("keep_id"))

    # Texts of the different lines of a leaf, each read once from its first document.
    several = variants.where("n_variants > 1")
    # A fixed number of leaf marks, small enough for every executor, spares most lines the join.
    mark = F.pmod("leaf", F.lit(LEAF_MARKS)).alias("mark")
    texts = _lines(docs).select(F.col("doc_id").alias("first_id"), leaf, F.xxhash64(plain).alias("line"), "plain")
    marked = texts.withColumn("mark", mark).join(F.broadcast(several.select(mark).distinct()), "mark", "left_semi")
    texts = marked.select("first_id", "line", "plain")
    behind = F.slice(F.split("plain", " "), DEPTH + 1, F.size(F.split("plain", " ")))
    slots = several.join(texts.dropDuplicates(["first_id", "line"]), ["first_id", "line"]).select(
        "leaf", "line", "n_docs", "first_id", F.posexplode(behind).alias("place", "token")
    )
    slots = stored(slots)
    # Documents known to have a token there; it only ranks the tokens, so lines of one document cannot push theirs.
    support = slots.groupBy("leaf", "place", "token").agg(
        F.greatest(F.max("n_docs"), F.count_distinct("first_id")).alias("support")
    )
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("support")).alias("rank"), "place", "token")))
    fixed = F.slice("ranked", 1, F.ceil(SIMILARITY * F.size("ranked")).cast("int"))
    templates = (
        slots.join(support, ["leaf", "place", "token"])
        .groupBy("leaf", "line", "n_docs", "first_id")
        .agg(ranked.alias("ranked"))
        .select("line", "n_docs", "first_id", F.xxhash64("leaf", fixed).alias("template"))
    )
    templates = stored(templates)
    # Lines of a template may share documents, so those of each likely one are counted.
    likely = templates.groupBy("template").agg(F.sum("n_docs").alias("most"), F.min("first_id").alias("keep_id"))
    members = templates.join(likely.where(F.col("most") >= min_docs), "template").select("template", "line", "keep_id")
    held = placed.join(members, "line").groupBy("template").agg(F.count_distinct("doc_id").alias("n_docs"))
    shared = members.join(held.where(F.col("n_docs") >= min_docs), "template").select("line", "keep_id")

    recurring = equal.union(shared).groupBy("line").agg(F.min("keep_id").alias("keep_id"))
    return placed.join(recurring, "line").where("doc_id <> keep_id").select("doc_id", "line")


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` (doc_id, text, ...) without recurring lines, as ``doc``, with n_lines and n_dropped.

    ``doc`` is a struct of all columns with the new text, so none can clash. A text whose
    lines are all dropped becomes empty. Null and empty texts have no lines and stay; rows
    with a null doc_id stay as they are; repeated rows count as one document.
    """
    dropped = recurring_lines(docs, min_docs).groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    rows = docs.select(F.col("doc_id").alias("of"), F.struct("*").alias("doc"))
    joined = rows.join(dropped.withColumnRenamed("doc_id", "of"), "of", "left")
    lines = F.split("doc.text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("dropped", F.xxhash64(_plain(line))))
    rest = F.when(F.col("dropped").isNotNull(), kept).otherwise(lines)
    return joined.select("doc", lines.alias("lines"), rest.alias("rest")).select(
        F.col("doc").withField("text", F.array_join("rest", "\n")).alias("doc"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("rest"), F.lit(0)).alias("n_dropped"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc.doc_id", "doc.text", "n_lines", "n_dropped")


def keep_own_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without recurring lines; documents that lose all their words that way go."""
    rows = drop_recurring_lines(docs).where("n_dropped = 0 or doc.text rlike '[^\\\\x20\\\\x09-\\\\x0D]'").select("doc.*")
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows
