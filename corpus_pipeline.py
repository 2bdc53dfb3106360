"""From raw documents to training shards: quality, near-duplicates, test-set leaks, mix, shuffle.

Each stage works on all documents that the one before it kept. Its result is written as Parquet and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalstats.llm.contamination import find_contamination
from pedalstats.llm.mixing import mix_documents
from pedalstats.llm.quality import good_documents
from pedalstats.llm.sharding import shard_rows
from pedalstats.llm.simhash import without_near_duplicates
from pedalstats.sources.store import new_run_dir, store
from pedalstats.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules and their language's perplexity band."""
    return good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    return find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What the mix takes of each document; a document taken again is another row."""
    return mix_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with a shard and a slot for every row."""
    return shard_rows(docs, ["doc_id", "text"])


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, sf_dir), folder, f"stage-{number + 1}")
    return docs
