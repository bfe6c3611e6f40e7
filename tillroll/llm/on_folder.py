"""Every corpus job as a function of the session and a folder that holds documents.parquet, pages.parquet, labels.parquet and benchmark.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, line_dedup, nearest_vectors, packing, personal_data, quality_classifier, quality_rules, sharding, simhash, url_rules
from tillroll.llm.saved import saved


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and the group of documents within two bits."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat an earlier line up to two edits or a tenth of the words, and how many went from each."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, edits=2, min_chars=40)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(_table(spark, folder, "documents"), tokenizer, capacity=2048)


PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that covers its url."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents dealt to 40 shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), shards=40)
    nothing = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", nothing)


def rule_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text statistics and whether it passes fixed limits and the rules learned from the labels."""
    statistics = saved(quality_rules.document_statistics(_table(spark, folder, "documents")))
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("_bad"))
    rules = quality_rules.learn_rules(statistics.join(labels, "doc_id"), F.col("_bad"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality_rules.judge(statistics, rules)
    return judged.select(*counts, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by")


def _remainder(column: str, divisor: int):
    """A fixed share of documents by the checksum of their id, to learn from one part and test on the other."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels of four fifths of the documents."""
    docs, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 5) == 0
    labels = _table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = quality_classifier.fit(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the known languages of three quarters of the documents."""
    docs, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 4) == 2
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(model, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.ambiguous")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain a passage of a benchmark item, and where."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has emails, IP addresses, card numbers and phone numbers."""
    found = _table(spark, folder, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("p"))
    return found.select("doc_id", "p.*")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
