"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mask and mix.

Each stage takes (spark, docs, folder) and works on the documents that the one before it kept. Between the
stages the documents are written to the shared work folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import decontamination, host_quality, near_duplicates, personal_data, source_mix
from quire.llm.storage import save
from quire.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return host_quality.drop_poor(docs)


def near_duplicates_out(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each remaining document go into the training mix."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates_out),
    ("decontamination", decontaminate),
    ("personal data", mask),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the mix."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
