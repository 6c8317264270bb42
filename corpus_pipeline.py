"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the one before kept, and the
folder of the side tables (labels, benchmark). ``run`` writes every stage's
result as Parquet and reads it back, so a stage never repeats earlier work and a
lost executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, line_runs, packing, quality, simhash
from marketlens.llm.queries import table, tokenizer_file
from marketlens.llm.storage import Scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the labelled ones."""
    scratch = Scratch(spark, "pipeline-quality")
    whole = docs.select("doc_id", "lang", "text", F.struct(*docs.columns).alias("document"))
    measured = scratch.store(quality.measure(whole).drop("text"), "measured")
    labelled = measured.drop("document").join(table(spark, sf_dir, "labels").select("doc_id", "quality"), "doc_id")
    cutoffs = scratch.store(quality.choose_cutoffs(labelled), "cutoffs")
    return quality.judge(measured, cutoffs).where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each long line kept only in the first document that has it."""
    kept = line_runs.drop_repeated_lines(docs, Scratch(spark, "pipeline-lines"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs, Scratch(spark, "pipeline-simhash"), words=3, distance=3).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return decontamination.drop_leaks(docs, table(spark, sf_dir, "benchmark")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    scratch = Scratch(spark, "pipeline-packing")
    parts = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(scratch.store(parts, "pieces"), scratch)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    scratch = Scratch(spark, "pipeline")
    docs, before = table(spark, sf_dir, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        name = f"stage-{number}"
        docs = scratch.store(stage(spark, docs, sf_dir), name)
        if before:
            scratch.drop(before)
        before = name
    return docs
