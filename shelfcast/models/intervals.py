"""Prediction intervals estimated from a model's residuals on held-out rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip
from shelfcast.operators.sketches import QUANTILE_ACCURACY

# Buckets with fewer held-out rows than this fall back to the global margins.
_MIN_ROWS = 30


@dataclass(frozen=True)
class ErrorMargins:
    """Offsets added to a forecast to get the bounds of its prediction interval.

    Errors grow with the forecast, so each log2 bucket of forecasts has its own margins. The None
    key holds the global fallback for all other buckets. Without held-out rows there are no margins.
    """

    by_level: dict[int | None, list[float]]

    @classmethod
    def fit(cls, scored_df: DataFrame, coverage: float) -> "ErrorMargins":
        """Estimate margins spanning the central `coverage` fraction of residuals in one pass."""
        if not 0 < coverage < 1:
            raise ValueError(f"The coverage must lie between 0 and 1, not {coverage}")
        tail = (1 - coverage) / 2
        quantiles = F.percentile_approx("residual", [tail, 1 - tail], QUANTILE_ACCURACY)
        bucketed_df = scored_df.select(
            _prediction_bucket().alias("level"), "residual"
        ).dropna()
        stats = bucketed_df.rollup("level").agg(F.count("*"), quantiles).collect()
        return cls(
            {
                bucket: margins
                for bucket, n, margins in stats
                if bucket is None or n >= _MIN_ROWS
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `low` and `high` bounds that always enclose `predicted`, or nulls without margins."""
        margins = F.lit(self.by_level.get(None)).cast("array<double>")
        for bucket in sorted(self.by_level.keys() - {None}):
            margins = F.when(
                _prediction_bucket() == bucket, F.lit(self.by_level[bucket])
            ).otherwise(margins)
        low_margin = clip(margins[0], upper=0.0)
        high_margin = clip(margins[1], lower=0.0)
        forecast = F.col("predicted")
        return df.withColumns(
            {"low": forecast + low_margin, "high": forecast + high_margin}
        )


def _prediction_bucket() -> Column:
    return F.floor(F.log2(1 + F.abs("predicted")))
