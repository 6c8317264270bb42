"""The corpus operators applied to whole tables, each with its production settings.

Every function takes the session and the folder of the tables, runs one operator
and reduces its output to comparable columns: counts, positions and checksums.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, fill_middle, line_runs, packing, piece_counts, quality, secrets,
                            simhash, spelling, token_store, toxicity, warc)
from marketlens.llm.storage import Scratch


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names, the same on all machines."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode and store all documents, read the store back and check-sum each document's ids."""
    folder = f"{Scratch(spark, 'token-store').folder}/store"
    token_store.write_token_store(table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_token_store(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; labels of held-out documents are not learned from."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), Scratch(spark, "simhash"), words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def greedy_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return piece_counts.count_pieces(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, with cutoffs proven on labelled ones of its language."""
    scratch = Scratch(spark, "quality")
    measured = scratch.store(quality.measure(table(spark, root, "documents").select("doc_id", "lang", "text")).drop("text"),
                             "measured")
    labelled = measured.join(table(spark, root, "labels").select("doc_id", "quality"), "doc_id")
    return quality.judge(measured, scratch.store(quality.choose_cutoffs(labelled), "cutoffs")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "failed_rules")


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document, and the hash of the text that stays."""
    kept = line_runs.drop_repeated_lines(table(spark, root, "documents"), Scratch(spark, "line-runs"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages and read every record back."""
    files = warc.write_archives(table(spark, root, "pages"), Scratch(spark, "archives"))
    return warc.read_archives(spark, files).where("record_type <> 'gap'").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and the alignment's score."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    scratch = Scratch(spark, "packing")
    parts = packing.token_pieces(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    parts = scratch.store(parts.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(parts, scratch).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per basic kind, all spans, and a hash of the basic ones."""
    found = secrets.find_secrets(table(spark, root, "documents"), Scratch(spark, "secrets"))
    spell = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    basic = F.filter("secrets", lambda s: s["number"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spell(basic).cast("binary"), 256).alias("base_sha256"), spell(F.col("secrets")).alias("spans"))


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange documents for training to fill in the middle, and restore them to prove that nothing is lost."""
    texts = fill_middle.restore_texts(fill_middle.fill_in_middle(table(spark, root, "documents")))
    digest = lambda name: F.sha2(F.col(name).cast("binary"), 256)
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        digest("output").alias("output_sha256"), digest("restored").alias("restored_sha256"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words of all documents and their variants, with typing errors added at a known rate."""
    words = spelling.drop_letters(spelling.running_words(table(spark, root, "documents")), every=199)
    return spelling.group_variants(spelling.vocabulary(words), Scratch(spark, "spelling"))
