"""From raw documents to training samples, in five stages.

Each stage takes what the one before it kept. The results are written to the
shared folder and read again, so a stage never repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablewise.llm.common import fold, read, stored
from tablewise.llm.decontamination import benchmark_matches, question_and_answer
from tablewise.llm.quality import score_quality
from tablewise.llm.repeated_lines import drop_repeated_lines
from tablewise.llm.segmentation import model_file, segment
from tablewise.llm.simhash import keep_one_of_each_group


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model takes for good."""
    scored = score_quality(docs, read(spark, sf_dir, "labels"), fold("doc_id", 3) != 1, score_col="_quality")
    return scored.where("_quality >= 0.5").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    kept = drop_repeated_lines(docs).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = benchmark_matches(docs, question_and_answer(read(spark, sf_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def segmented(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of each document."""
    return segment(docs, model_file()).drop("text")


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("segmentation", segmented),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
