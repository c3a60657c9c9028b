"""The text jobs over one folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, fill_in_middle, license_scans, main_text, near_duplicates, packing
from fleetpulse.llm import personal_data, quality_classifier, quality_rules, repeated_bytes, secret_scans
from fleetpulse.session import run_folder
from fleetpulse.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def good_texts(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents that people marked as good."""
    return read_table(spark, root, "labels").where("quality = 1").select("doc_id")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, root, "documents"), tokenizer_file()))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts, repetition and the quality verdict of every document."""
    judged = quality_rules.judge(read_table(spark, root, "documents"), good_texts(spark, root))
    return judged.select("doc_id", "quality_rules.*")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    hits = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document, by kind and place."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scans.scan(documents, f"{run_folder(spark, 'secret-ledger')}/blobs")
    kinds = ("assign", "access", "hex")
    return found.select(
        "doc_id",
        *(secret_scans.counted(F.col("findings"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(secret_scans.listed(F.col("findings"), kinds).cast("binary"), 256).alias("base_sha256"),
        secret_scans.listed(F.col("findings")).alias("spans"),
    )


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier ones."""
    kept = repeated_bytes.remove_repeated(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely people would mark every document as good; a fifth of all labels is held out."""
    documents = read_table(spark, root, "documents")
    held_out = quality_classifier.held_out(F.col("doc_id"))
    marks = read_table(spark, root, "labels").where(~held_out)
    prior = marks.agg(F.avg("quality")).first()[0]
    model = quality_classifier.train(
        documents, marks.where("quality = 1"), documents.where(~held_out), 0.5 if prior is None else prior
    )
    scored = quality_classifier.scores(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    texts = main_text.extract(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in every document, and where they stand."""
    return license_scans.scan(read_table(spark, root, "documents"), license_scans.notices(spark))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document, and the words that give it away, by kind and place."""
    found = personal_data.find(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = personal_data.KINDS[:4]
    return found.select(
        "doc_id",
        *(personal_data.counted(F.col("personal_data"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(personal_data.listed(F.col("personal_data"), kinds).cast("binary"), 256).alias("base_sha256"),
        personal_data.listed(F.col("personal_data")).alias("spans"),
    )


def fill_in_middle_texts(spark: SparkSession, root: str) -> DataFrame:
    """Where every document is cut for fill-in-the-middle training, with checksums of the output and its way back."""
    examples = fill_in_middle.transform(read_table(spark, root, "documents"))
    return fill_in_middle.restore(examples).drop("text").withColumnRenamed("text_sha256", "restored_sha256")
