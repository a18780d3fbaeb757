"""Perplexity-based quality filtering using a language model trained on trusted documents."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import select_texts, filter_by_doc_ids
from shelfcast.llm.kneser_ney import KneserNey
from shelfcast.llm.scratch import stored, workspace
from shelfcast.operators.lookups import Lookup, attach

# Quantile resolution, in bins per unit of log10 perplexity.
_STEPS = 1000


@dataclass(frozen=True)
class QualitySettings:
    """Settings for model training and per-language perplexity thresholds.

    An n-gram model of the given `order` is trained on half of the trusted documents, selected by id
    hash and capped at `max_training_docs`. The rest are held out for calibration.

    Each language's threshold is `margin` times the `trusted_quantile` of its calibration documents'
    perplexity, so it is unaffected by the amount of low-quality text. Only a language with fewer
    than `min_calibrating_docs` calibration documents falls back to the `corpus_quantile` of all its
    documents, if that is higher. Documents with identical text are counted once throughout.
    """

    order: int = 3
    max_training_docs: int = 5000
    trusted_quantile: float = 0.98
    corpus_quantile: float = 2 / 3
    margin: float = 1.5
    min_calibrating_docs: int = 20

    def __post_init__(self) -> None:
        if not (0 < self.trusted_quantile <= 1 and 0 < self.corpus_quantile <= 1):
            raise ValueError("Quantiles must lie in (0, 1]")
        if self.min_calibrating_docs < 1:
            raise ValueError("A trusted quantile needs a calibrating document")


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids whose labels are all good and non-toxic. A null `quality` is not good."""
    is_good = F.col("quality").eqNullSafe(1) & ~F.col("toxic").eqNullSafe(1)
    return (
        labels.groupBy("doc_id")
        .agg(F.every(is_good).alias("good"))
        .filter("good")
        .drop("good")
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return `lang`, `n_tokens`, `perplexity`, `max_perplexity` and `kept` for each `doc_id`.

    `trusted_ids` holds the `doc_id` of known-good documents. A null text is scored as empty.

    Every document is scored and compared with its language's threshold, which is inclusive. Null
    and empty languages form a single group. Rows that share a `doc_id` are classified together,
    under the language that sorts first. With fewer than two trusted documents there is no training
    data and all documents are kept. Rows with a null `doc_id` are dropped, long texts are not
    truncated, extra columns may have any name, and empty input returns an empty result.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
    with workspace(docs.sparkSession) as materialize:
        trusted_flags = (
            trusted_ids.select("doc_id")
            .distinct()
            .withColumn("is_trusted", F.lit(True))
        )
        digest = F.sum(F.xxhash64("text").cast("decimal(20, 0)")).alias("digest")
        doc_metadata = (
            select_texts(docs, language)
            .groupBy("doc_id")
            .agg(F.min("lang").alias("lang"), digest)
        )
        doc_metadata = materialize(doc_metadata.join(trusted_flags, "doc_id", "left"))
        candidate_ids = doc_metadata.filter("is_trusted").select("doc_id")
        n_training = min(candidate_ids.count() // 2, settings.max_training_docs)
        training_ids = materialize(
            candidate_ids.orderBy(F.xxhash64("doc_id")).limit(n_training)
        )
        if Lookup.stored(training_ids, ["doc_id"]).is_small:
            training_ids = F.broadcast(training_ids)
        model = KneserNey.fit(
            materialize(filter_by_doc_ids(select_texts(docs), training_ids)),
            settings.order,
        )
        scored_docs = stored(
            doc_metadata.join(
                training_ids.withColumn("is_training", F.lit(True)), "doc_id", "left"
            )
            .withColumn(
                "calibrates", F.isnotnull("is_trusted") & F.isnull("is_training")
            )
            .join(model.score(docs), "doc_id")
            .select("doc_id", "lang", "digest", "calibrates", "n_tokens", "perplexity")
        )
    thresholds = Lookup.stored(
        stored(_compute_perplexity_thresholds(scored_docs, settings)), ["lang"]
    )
    return attach(scored_docs, thresholds, spread_by=["doc_id"]).select(
        "doc_id",
        F.nullif("lang", F.lit("")).alias("lang"),
        *("n_tokens", "perplexity", "max_perplexity"),
        (F.col("perplexity") <= F.col("max_perplexity")).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, unchanged."""
    return filter_by_doc_ids(
        docs, classify_quality(docs, trusted_ids, settings).filter("kept")
    )


def _compute_perplexity_thresholds(
    scored_docs: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Compute the perplexity threshold for each language.

    Each task counts its distinct texts per bin, which avoids sorting a whole language in one task.
    """
    bin_expr = f"ceil(log10(perplexity) * {_STEPS})"

    def compute_quantile(quantile: float, condition: str) -> Column:
        return F.expr(
            f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY if({condition}, {bin_expr}, NULL))"
        )

    distinct_texts = scored_docs.groupBy("lang", "digest").agg(
        F.max("perplexity").alias("perplexity"),
        F.bool_or("calibrates").alias("calibrates"),
    )
    trusted_bin = compute_quantile(settings.trusted_quantile, "calibrates")
    fallback_bin = F.greatest(
        compute_quantile(settings.corpus_quantile, "true"), trusted_bin
    )
    can_calibrate = F.count_if("calibrates") >= settings.min_calibrating_docs
    selected_bin = F.when(can_calibrate, trusted_bin).otherwise(fallback_bin)
    threshold = settings.margin * F.pow(F.lit(10.0), selected_bin / _STEPS)
    return distinct_texts.groupBy("lang").agg(threshold.alias("max_perplexity"))
