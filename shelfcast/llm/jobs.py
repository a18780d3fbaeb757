"""Job entry points that run each corpus operator on a data directory's full `documents` table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.corpus import read_corpus_table, read_documents
from shelfcast.llm.decontamination import flag_contamination
from shelfcast.llm.divergence import apply_divergence_rules
from shelfcast.llm.fuzzy_lines import LineSimilarity, remove_repeated_lines
from shelfcast.llm.mixing import MixtureSettings, mix_sources
from shelfcast.llm.near_duplicates import SimilaritySettings, cluster_near_duplicates
from shelfcast.llm.pitman_yor import PitmanYor
from shelfcast.llm.quality_classifier import (
    QualitySettings,
    classify_quality,
    select_trusted_ids,
)
from shelfcast.llm.repeated_spans import remove_repeated_spans
from shelfcast.llm.sharding import assign_shards
from shelfcast.llm.token_store import write_tokens
from shelfcast.runtime import resolve_output_path


def temperature_mix(
    spark: SparkSession,
    data_dir: str,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Temperature-sample the sources up to a token budget, returning one row per sampled copy."""
    return mix_sources(
        read_documents(spark, data_dir),
        MixtureSettings(budget, target_entropy, max_epochs),
    )


def repeated_spans(spark: SparkSession, data_dir: str, length: int = 50) -> DataFrame:
    """Remove spans seen in earlier documents; return removal stats and the cleaned text's hash."""
    deduplicated = remove_repeated_spans(read_documents(spark, data_dir), length)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Flag whether each document contains an item from the `benchmark` table."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(read_documents(spark, data_dir), benchmark, threshold)


def perplexity_filter(
    spark: SparkSession,
    data_dir: str,
    max_training_docs: int = QualitySettings.max_training_docs,
) -> DataFrame:
    """Classify documents with a Kneser-Ney model trained on those marked good in `labels`."""
    trusted_ids = select_trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    settings = QualitySettings(max_training_docs=max_training_docs)
    return classify_quality(read_documents(spark, data_dir), trusted_ids, settings)


def pitman_yor_scores(
    spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on all but the held-out fold.

    A document's fold is the CRC-32 of its ID cast to a string, modulo `folds`.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold
    )
    model = PitmanYor.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        *("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def divergence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against length, repetition and language divergence rules."""
    return apply_divergence_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "character_distance", "word_distance"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Cluster exact and near-duplicate documents, marking one per cluster as `kept`."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), SimilaritySettings(threshold)
    )
    return clusters.select("doc_id", "class_id", "kept")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the token IDs of all documents to `tokens`, then read them back to compute checksums.

    The tokenizer defaults to `$TOKENIZER_DIR/word_bpe_49k.json`.
    """
    by_word = tokenizer_file is None
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_documents(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "tokens")
    return write_tokens(docs, path, tokenizer_file, end_id, by_word).checksums()


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and a slot, co-locating identical texts.

    `law` names the metric guaranteed to be balanced. `grown_shard`, the assignment for
    `n_shards + 1` shards, is null because changing the shard count requires a full repack.
    """
    return assign_shards(read_documents(spark, data_dir), n_shards).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def fuzzy_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return remove_repeated_lines(
        read_documents(spark, data_dir), LineSimilarity(threshold)
    )
