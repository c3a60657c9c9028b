"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept. Its result is written as Parquet
and read again, so a lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import decontamination, near_duplicates, packing, quality_rules, secret_scans
from fleetpulse.llm.queries import good_texts, tokenizer_file
from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot
from fleetpulse.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    judged = quality_rules.judge(docs, good_texts(spark, sf_dir))
    return judged.where("quality_rules.kept").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    classes = near_duplicates.near_duplicates(docs)
    copies = classes.where("doc_id != class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more stands in the benchmark."""
    hits = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(hits.where(decontamination.is_contaminated()).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and replaces the secrets in it by a mark."""
    found = secret_scans.scan(docs, f"{run_folder(spark, 'secret-ledger')}/blobs")
    hidden = found.withColumn("text", secret_scans.redact(found["text"], found["findings"]))
    return hidden.selectExpr(*("CAST(length(text) AS bigint) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents in as few training sequences as possible.

    Each row holds the token ids of one piece; ``packing.sequences`` joins them.
    """
    return packing.pack(packing.token_pieces(docs, tokenizer_file(), with_ids=True))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for _, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, sf_dir), folder)
    return docs
