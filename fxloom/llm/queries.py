"""Ready-made queries of (spark, folder of tables), each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import chat, decontaminate, language, lines, packing, periods, quality, resample, rules, simhash, substrings, token_files, warc
from fxloom.llm.tokens import tokenizer_path
from fxloom.session import new_run_dir
from fxloom.sources.tables import table_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens: a row for each piece and its place."""
    return pack_table(spark, _documents(spark, root))


def pack_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    staged = f"{new_run_dir(spark, 'pieces')}/pieces"
    packing.cut_documents(docs, tokenizer_path()).write.parquet(staged)
    return packing.pack(spark.read.parquet(staged))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read the files back and describe each document."""
    folder = new_run_dir(spark, "tokens")
    files = token_files.write_token_files(_documents(spark, root), folder, tokenizer_path())
    return token_files.read_files(spark, folder, files, with_ids=False).drop("ids")


def _fifth(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 5


def language_of_table(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Learn from four fifths of the documents, by a checksum of doc_id, and judge them all."""
    return language.identify(docs, *language.learn(docs.where(_fifth() != 0)), keep=keep)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, and whether it was held out of training."""
    found = language_of_table(_documents(spark, root))
    return found.select("doc_id", F.coalesce(_fifth() == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "mixture")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base signals, distances from the corpus languages and the verdict for every document."""
    staged = f"{new_run_dir(spark, 'signals')}/signals"
    rules.text_signals(_documents(spark, root)).write.parquet(staged)
    return rules.judge(spark.read.parquet(staged))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well they align."""
    return decontaminate.find_leaks(_documents(spark, root), spark.read.parquet(table_path(root, "benchmark")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives, read the archives back and describe each record."""
    folder = new_run_dir(spark, "archives")
    names = warc.write_archives(warc.mark_revisits(spark.read.parquet(table_path(root, "pages"))), folder)
    return warc.read_archives(spark, folder, names, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text, source and language within the source.

    A good document is one labelled as of quality and not as toxic.
    """
    docs, keys = _documents(spark, root), ["source", "lang"]
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", (F.col("quality") * (1 - F.coalesce("toxic", F.lit(0)))).alias("good"))
    odds, share = quality.learn(docs.join(quality.sample_labels(labels), "doc_id"))
    staged = f"{new_run_dir(spark, 'evidence')}/evidence"
    quality.evidence(docs, odds, keys).write.parquet(staged)
    found = quality.combine(spark.read.parquet(staged), keys, share)
    return found.withColumn("kept", F.col("score") >= 0.5)


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation with legal turns, rendered piece by piece."""
    return chat.repair(spark.read.parquet(table_path(root, "conversations")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document (4-word shingles) and its component at 4 bits or fewer."""
    return simhash.near_duplicates(_documents(spark, root), new_run_dir(spark, "simhash"))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    return substrings.remove_repeats(_documents(spark, root).select("doc_id", "text"), new_run_dir(spark, "repeats"))


def without_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines every document loses because 10 or more documents have them, and a digest of the rest."""
    left = lines.drop_common_lines(_documents(spark, root), min_docs=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with every document's score."""
    target = spark.read.parquet(table_path(root, "benchmark"))
    return resample.resample(_documents(spark, root), target, new_run_dir(spark, "resample"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every text its number of periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    found = periods.collapse_repeats(docs)
    # The greatest length wins, then the smallest start, then the smallest period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
