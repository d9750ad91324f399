"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written
and read again before the next stage. All but the last return the columns of `documents`.
A doc_id may be null or repeated, so stages tell rows apart by their place in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import decontaminate, language, queries, simhash, substrings
from fxloom.session import new_run_dir
from fxloom.sources.tables import table_path


#: Columns that together differ in every row: a hash of its file's path, and its number there.
ROW = ("_file", "_row")

#: A repeated passage has at least this many bytes and words.
PASSAGE_BYTES, PASSAGE_WORDS = 250, 51


def with_row_key(docs: DataFrame) -> DataFrame:
    """doc_id, text, all columns as one (doc) and `ROW`, which is the same at every reading of the Parquet files."""
    place = (F.xxhash64("_metadata.file_path").alias(ROW[0]), F.col("_metadata.row_index").alias(ROW[1]))
    return docs.select("doc_id", "text", F.struct("*").alias("doc"), *place)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (null texts, texts without letters); name the others' language."""
    whole = docs.select("doc_id", "text", "lang", F.struct("*").alias("doc"))
    found = queries.language_of_table(whole, keep=("doc",)).where(F.col("lang_pred") != language.UNKNOWN)
    return found.select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep one row, with the smallest doc_id."""
    rows = with_row_key(docs)
    return rows.join(simhash.one_of_each(rows, new_run_dir(spark, "simhash"), ROW), [*ROW], "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of over 50 words that occur more than once; drop documents of which nothing is left.

    A passage is a run of bytes of which each lies in a string of 250 bytes that starts
    elsewhere too. 51 words of prose with their spaces nearly always have that many bytes, as
    words of four letters do; runs of fewer words, such as notices of a line, stay.
    """
    whole = docs.select("text", F.struct("*").alias("doc"))
    cut = substrings.remove_repeats(whole, new_run_dir(spark, "repeats"), PASSAGE_BYTES, with_text=True, min_words=PASSAGE_WORDS)
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.select(F.col("doc").withField("text", F.col("text")).withField("n_chars", F.length("text").cast("long")).alias("doc")).select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that hold a benchmark item."""
    rows = with_row_key(docs)
    leaks = decontaminate.find_leaks(rows, spark.read.parquet(table_path(sf_dir, "benchmark")), keep=ROW)
    return rows.join(leaks.select(*ROW).distinct(), [*ROW], "left_anti").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4096 tokens."""
    return queries.pack_table(spark, docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the result of the last one."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
