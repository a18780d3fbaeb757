"""Corpus preparation pipeline: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes the previous stage's output and the data directory containing the `labels` and
`benchmark` tables. All stages drop rows with a null `doc_id`, treat null text as empty, pass extra
columns through unchanged, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.corpus import read_corpus_table, read_documents
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import sample_documents
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.quality_classifier import filter_by_quality, select_trusted_ids
from shelfcast.llm.scratch import freeing_shuffles
from shelfcast.llm.sharding import shard_documents
from shelfcast.runtime import resolve_output_dir
from shelfcast.sources import folders
from shelfcast.sources.stages import write_stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score poorly for their language under a model of the trusted documents.

    Rows that share a `doc_id` are kept or dropped together. A score exactly at the cutoff passes.
    """
    return filter_by_quality(
        docs, select_trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each exact or near-duplicate cluster and drop duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, including all rows with the same `doc_id`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones without exceeding the input word count.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    return sample_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, even duplicates, a unique (`shard`, `slot`), overwriting those columns."""
    return shard_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, write each output under its stage name and return the last."""
    docs = read_documents(spark, sf_dir)
    output_root = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        with freeing_shuffles(spark):
            docs = write_stage(
                stage(spark, docs, sf_dir), folders.join(output_root, name)
            )
    return docs
