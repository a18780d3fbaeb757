"""Token ids stored in Parquet list columns, laid out for predicate pushdown and column pruning.

A store is a directory with two tables. `documents` holds `doc_id`, `n_tokens`, `ids` and optional
`metadata`, sorted by `doc_id` across and within files. Row groups and pages are kept small and
carry statistics and page indexes, so a filter on `doc_id` skips unrelated data, and reading the
other columns never scans the ids. `files` records each file's offset in the global token stream;
it is written last and marks the store as complete.
"""

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelfcast.llm.corpus import select_texts
from shelfcast.llm.word_encoder import WordEncoder, encode_texts, supports_word_encoding
from shelfcast.llm.words import rebatch_by_bytes
from shelfcast.runtime import freeing_shuffles
from shelfcast.sources import folders
from shelfcast.sources.stages import read_stage, safe_overwrite_writer, write_stage

_FILE_INDEX_SCHEMA = "file string, first_doc_id long, last_doc_id long, file_tokens long, file_start long"
_ENCODE_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding and size settings for token ids. A page is the smallest readable unit.

    `dictionary` stores each id as a bit-packed index into its row group's dictionary;
    `delta` stores bit-packed differences and needs no dictionary page before the first read.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}")

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": True,
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. `rows` has the stored columns plus `file` name and `row` index."""

    rows: DataFrame
    files: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        files = read_stage(
            spark, folders.join(path, "files"), StructType.fromDDL(_FILE_INDEX_SCHEMA)
        )
        rows = _read_documents(spark, path)
        existing_files = {location.rpartition("/")[2] for location in rows.inputFiles()}
        if any(entry.file not in existing_files for entry in files.take(1)):
            raise FileNotFoundError(
                f"The replacement of the token store at {path} did not finish"
            )
        return cls(rows, files)

    def documents(self, first_doc_id: int, last_doc_id: int) -> DataFrame:
        """Return the rows in an inclusive `doc_id` range, reading only the matching pages."""
        in_range = F.col("doc_id").between(first_doc_id, last_doc_id)
        return self.rows.filter(in_range).drop("file", "row")

    def index(self) -> DataFrame:
        """Return all stored columns except `ids`, plus each document's `start` token offset."""
        return self._with_start(self.rows.drop("ids")).drop("file", "row")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens in [`start`, `end`) as `doc_id`, `start` and `ids` per document."""
        file_end = F.col("file_start") + F.col("file_tokens")
        files = self.files.filter((F.col("file_start") < end) & (file_end > start))
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - slice_start
        docs = self._with_start(
            self._between(files, "first_doc_id", "last_doc_id").drop("ids")
        )
        docs = docs.join(files.select("file"), "file").filter(length > 0)
        ids = self._between(docs, "doc_id", "doc_id").select("file", "row", "ids")
        sliced = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        joined = docs.join(ids, ["file", "row"])
        return joined.select("doc_id", slice_start.alias("start"), sliced.alias("ids"))

    def checksums(self) -> DataFrame:
        """Scan all token ids and return `doc_id`, `start`, `n_tokens` and `ids_crc32` per document.

        The CRC-32 is computed over the ids as little-endian unsigned 32-bit integers.
        """

        def add_checksums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bounds = batch["ids"].offsets.to_numpy().astype(np.int64)
                ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
                crcs = [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)]
                with_counts = batch.drop_columns("ids").append_column(
                    "n_tokens", pa.array(np.diff(bounds))
                )
                yield with_counts.append_column("ids_crc32", pa.array(crcs, pa.int64()))

        schema = "file string, row long, doc_id long, n_tokens long, ids_crc32 long"
        df = self.rows.select("file", "row", "doc_id", "ids").mapInArrow(
            add_checksums, schema
        )
        return self._with_start(df).select("doc_id", "start", "n_tokens", "ids_crc32")

    def _between(self, ranges: DataFrame, first: str, last: str) -> DataFrame:
        """Filter to the `doc_id` span of `ranges`, pushing the predicate down to the page index."""
        [(min_id, max_id)] = ranges.agg(F.min(first), F.max(last)).collect()
        return self.rows.filter(F.col("doc_id").between(F.lit(min_id), F.lit(max_id)))

    def _with_start(self, df: DataFrame) -> DataFrame:
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("file").orderBy("row")
        )
        return (
            df.join(self.files.select("file", "file_start"), "file")
            .withColumn(
                "start", F.col("file_start") + running_total - F.col("n_tokens")
            )
            .drop("file_start")
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    metadata: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
) -> TokenStore:
    """Tokenize each text, append `end_id` and write the result, overwriting any existing store.

    `tokenizer_file` is a `tokenizers` JSON file, read on the driver; truncation and padding are
    disabled. `by_word` caches encodings so that each worker encodes a word only once. It requires a
    tokenizer that ignores case and spacing and splits off punctuation; others raise `ValueError`.
    The columns listed in `metadata` are stored as fields of a struct column of that name.

    A null or empty text encodes to just `end_id`. Duplicate rows are preserved, and rows that share
    a `doc_id` are ordered by text. Rows with a null `doc_id` are dropped, long texts are not
    truncated, other columns may have any name, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not supports_word_encoding(tokenizer):
        raise ValueError(
            f"The ids of {tokenizer_file} depend on case, spacing or punctuation"
        )
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast({"tokenizer": tokenizer.to_str()})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            # Each task has one core, so extra threads would only compete with other tasks.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            local_tokenizer = Tokenizer.from_str(worker_state.value["tokenizer"])
            worker_state.value["encoder"] = (
                WordEncoder(local_tokenizer)
                if by_word
                else partial(encode_texts, local_tokenizer)
            )
        for batch in rebatch_by_bytes(batches, _ENCODE_BATCH_BYTES):
            ids = _append_end_token(
                worker_state.value["encoder"](batch["text"]), end_id
            )
            with_counts = batch.drop_columns("text").append_column(
                "n_tokens", ids.value_lengths().cast(pa.int64())
            )
            yield with_counts.append_column("ids", ids)

    texts = select_texts(
        docs, *([F.struct(*metadata).alias("metadata")] if metadata else [])
    )
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    token_fields = StructType.fromDDL("n_tokens long, ids array<int>")
    schema = StructType([*texts.drop("text").schema, *token_fields])
    encoded = ordered.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        encode, schema
    )
    target = folders.join(path, "documents")
    with freeing_shuffles(spark):
        safe_overwrite_writer(encoded, target).options(**layout.writer_options()).save(
            target, "parquet"
        )
    rows = _read_documents(spark, path)
    return TokenStore(
        rows, write_stage(_build_file_index(rows), folders.join(path, "files"))
    )


def _append_end_token(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    bounds = ids.offsets.to_numpy()
    values = np.insert(ids.values.to_numpy(), bounds[1:], end_id)
    return pa.ListArray.from_arrays(bounds + np.arange(len(bounds)), values)


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    location_cols = {
        "file": F.col("_metadata.file_name"),
        "row": F.col("_metadata.row_index"),
    }
    return spark.read.parquet(folders.join(path, "documents")).withColumns(
        location_cols
    )


def _build_file_index(df: DataFrame) -> DataFrame:
    files = df.groupBy("file").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum("n_tokens").alias("file_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per file.
    running_total = F.sum("file_tokens").over(Window.orderBy("first_doc_id", "file"))
    return files.withColumn("file_start", running_total - F.col("file_tokens"))
