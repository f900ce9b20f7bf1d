"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the output of the previous stage and the data directory for any other input tables.
All stages but the last return the ``documents`` schema. Extra columns are dropped, texts are read
in full regardless of length, and every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.decontamination import drop_contaminated
from tablesync.llm.documents import DOCUMENT_COLUMNS
from tablesync.llm.mixing import mix_sources
from tablesync.llm.near_duplicates import drop_near_duplicates
from tablesync.llm.quality import drop_low_quality
from tablesync.llm.queries import SHARDS, SOURCE_WEIGHTS
from tablesync.llm.sharding import assign_shards, write_shards
from tablesync.session import build_session
from tablesync.sources.scratch import materialize
from tablesync.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicate rows are all kept or all dropped."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, data_dir, "labels")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% overlap of five-word shingles).

    Duplicate rows are kept once. Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item, regardless of id. Null texts are kept."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources by weight, emitting a document once per epoch that samples words from it.

    Duplicate rows count once, texts with no words are dropped, and null is treated as a source.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed_docs = mix_sources(docs, SOURCE_WEIGHTS).rows(docs)
    return mixed_docs.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates and nulls, and assign ``shard`` and ``slot``."""
    return assign_shards(docs.select(*DOCUMENT_COLUMNS), SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data), arguments.output)
