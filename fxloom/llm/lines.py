"""Remove lines that many documents share, such as menus, notices and signatures.

Everything runs on Spark's own functions. Lines are counted and looked up by a 128-bit hash
of their normalised form, so texts themselves move only once, to meet the places of the
lines that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.skew import spread_join

#: White space that is stripped from both ends of a line before comparing it.
BLANK = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_lines(text: Column) -> Column:
    """Lines as they are compared: without white space at their ends, A to Z in lower case, other letters as they are."""
    bare = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANK)))
    # `lower` is much faster than `translate`, but it also changes letters beyond ASCII.
    return F.transform(bare, lambda x: F.when(F.octet_length(x) == F.char_length(x), F.lower(x)).otherwise(F.translate(x, UPPER, LOWER)))


def _hashed(value: Column) -> Column:
    """128 bits of a string, from two hashes with different seeds."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose normalised form is in at least `min_docs` documents.

    Each row of `docs` (doc_id, text; other columns are left out) is a document, also if
    its doc_id is null or repeated, and gives one row: doc_id, n_lines, n_dropped and the
    remaining text, its lines joined by line feeds. A null text counts as empty, and an
    empty text is one empty line. Forms of fewer than `min_chars` characters always stay.
    A text that loses all of its lines becomes empty. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("tid", _hashed(F.col("text")))
    lines = normalised_lines(F.col("text"))

    # One row for each different line of a document; Spark adds up equal ones before the shuffle.
    each = texts.select(F.explode(F.array_distinct(lines)).alias("line")).where(F.char_length("line") >= min_chars)
    common = each.groupBy(_hashed(F.col("line")).alias("line")).agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).select("line")

    # Equal texts lose the same lines, so places are kept once for each different text.
    placed = texts.select("tid", F.posexplode(F.transform(lines, lambda x: F.when(F.char_length(x) >= min_chars, _hashed(x)))).alias("place", "line"))
    gone = spread_join(placed.where("line is not null"), common, ["line"], "inner").groupBy("tid").agg(F.collect_set("place").alias("gone"))

    split = spread_join(texts, gone, ["tid"]).select("doc_id", F.split("text", "\n").alias("lines"), F.coalesce("gone", F.array().cast("array<int>")).alias("gone"))
    # `array_except` looks places up by hash and keeps their order.
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept = F.when(F.size("gone") == 0, F.col("lines")).otherwise(F.transform(left, lambda k: F.get("lines", k)))
    return split.select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("text")
    )
