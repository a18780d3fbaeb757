"""Label encoding for ids and names. Mappings stay in DataFrames to support any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookups import Lookup, attach
from shelfcast.operators.ordered import OrderedRows
from shelfcast.runtime import checkpoint_df, map_concurrently


def with_lexicographic_rank(
    distinct_df: DataFrame, column: str, output_col: str, n_rows: int | None = None
) -> DataFrame:
    """Rank distinct values from 0 as strings in code point order, so 10 sorts before 2."""
    text_df = distinct_df.withColumn("_text", F.col(column).cast("string"))
    ranked = (
        OrderedRows.of(text_df, ["_text"], n_rows=n_rows).with_position(output_col).rows
    )
    return ranked.withColumn(output_col, F.col(output_col).cast("int")).drop("_text")


@dataclass(frozen=True)
class LabelCodes:
    """Label encoding of one column. Null and unseen values map to the next unused code, `size`."""

    column: str
    lookup: Lookup
    size: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "LabelCodes":
        """Assign consecutive codes to the column's distinct non-null values in `df`."""
        values = checkpoint_df(df.select(column).filter(F.isnotnull(column)).distinct())
        size = values.count()
        ranked = with_lexicographic_rank(
            values, column, _code_column_name(column), size
        )
        return cls(column, Lookup.computed(ranked, [column]), size)


def encode_labels(
    df: DataFrame,
    column_map: Mapping[str, str],
    fit_on: DataFrame | None = None,
    spread_by: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Label-encode each input column in `column_map` to its output column, which may be the same.

    The encodings are fitted on `fit_on`, which defaults to `df`.
    """
    fit_df = df if fit_on is None else fit_on
    encodings = map_concurrently(
        df.sparkSession, lambda column: LabelCodes.fit(fit_df, column), column_map
    )
    joined = attach(df, *(codes.lookup for codes in encodings), spread_by=spread_by)
    encoded_cols = {
        column_map[codes.column]: F.coalesce(
            _code_column_name(codes.column), F.lit(codes.size)
        )
        for codes in encodings
    }
    return joined.withColumns(encoded_cols).drop(*map(_code_column_name, column_map))


def _code_column_name(column: str) -> str:
    return f"_code_of_{column}"
