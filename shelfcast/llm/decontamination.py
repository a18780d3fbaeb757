"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's distinct word shingles that also appear in a document.
Jaccard similarity is a poor fit here because documents can be much longer than items.

1. Items are partitioned by size, in powers of two. An item's MinHash sketch is its `k` smallest
   shingle hashes. `k` is derived from the partition's upper size bound: slightly more than the
   number of shingles an item of that size can miss and still meet the threshold.
2. A document's sketch holds its hashes up to the largest hash in any item sketch, so it grows with
   the document. It is only matched against partitions whose items it is long enough to contain.
3. A pair is a candidate if it misses no more of the item's sketch than the threshold allows.
   This produces no false negatives, regardless of the hash values.
4. Candidates are verified against the actual shingles.

Implemented entirely with DataFrame operations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.corpus import select_texts
from shelfcast.llm.scratch import Materializer, stored, workspace
from shelfcast.llm.skew import salted_join
from shelfcast.operators.lookups import Lookup

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{M}]+"
# Matches one character of a script written without spaces, plus its combining marks.
# The code point range lets most text skip the script lookups.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
    r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]\p{M}*"
)
# Sketch length beyond the allowed misses, so a single shared phrase doesn't produce a candidate.
_MIN_HITS = 2
# Shingles shared by more items than this (e.g. question templates) are ranked last for sketches.
_TEMPLATE_ITEMS = 8
# Maximum size, in 64-bit words, of the bitmap filter applied before a shuffle join.
_FILTER_WORDS = 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return all (`doc_id`, `item_id`) pairs whose `containment` is at least `threshold`.

    `benchmark` has `item_id` and `text` columns. Words are lowercased runs of letters and digits;
    in scripts without spaces, such as Chinese, Japanese and Thai, each character is a word. An item
    shorter than `shingle_words` forms a single shingle and matches any document that contains those
    words consecutively. Text with no words matches nothing. Items with the same word sequence are
    deduplicated to their smallest ID, which is null only if all of their IDs are null.

    Rows that share a `doc_id` are searched as one document, and rows with a null `doc_id` are
    dropped. Long texts are not truncated, other columns can have any name, and empty input produces
    an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("The threshold must lie in (0, 1] and a shingle needs a word")
    texts = select_texts(docs)
    with workspace(docs.sparkSession) as materialize:
        item_shingles = _explode_shingles(
            _deduplicate_items(benchmark), ["item", "item_id"], shingle_words
        )
        items = materialize(item_shingles.drop("n_shingles").distinct())
        index = materialize(
            _build_sketch_index(items.select("item", "hash"), threshold)
        )
        widths = _collect_shingle_widths(items) or [shingle_words]
        candidates = materialize(
            _candidates(_explode_document_shingles(texts, widths), index, materialize)
        )
        candidate_docs = texts.join(_select_doc_ids(candidates), "doc_id", "left_semi")
        shingles = _explode_document_shingles(candidate_docs, widths)
        scores = _compute_containment(
            candidates, items.join(candidates, "item", "left_semi"), shingles
        )
        return stored(scores.filter(F.col("containment") >= threshold))


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return one row per `doc_id` with a `contaminated` flag and matched item count (`n_items`).

    `item_id` and `containment` describe the match with the highest containment (ties broken by
    smallest ID) and are null for clean documents. See `find_contamination` for the matching rules.
    """
    sort_key = F.struct(-F.col("containment"), F.isnull("item_id"), "item_id")
    match_summary = (
        find_contamination(docs, benchmark, threshold, shingle_words)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", sort_key).alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    all_docs = (
        select_texts(docs)
        .select("doc_id")
        .distinct()
        .join(match_summary, "doc_id", "left")
    )
    contaminated = F.isnotnull("containment").alias("contaminated")
    n_items = F.coalesce("n_items", F.lit(0)).alias("n_items")
    return all_docs.select("doc_id", contaminated, n_items, "item_id", "containment")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` has no match in `find_contamination`, unchanged."""
    matches = find_contamination(docs, benchmark, threshold, shingle_words)
    contaminated_ids = _select_doc_ids(matches).alias("leaked")
    valid_docs = docs.filter(F.col("doc_id").isNotNull()).alias("docs")
    return valid_docs.join(
        contaminated_ids, F.col("docs.doc_id") == F.col("leaked.doc_id"), "left_anti"
    )


def _select_doc_ids(df: DataFrame) -> DataFrame:
    """Select `doc_id` from a materialized table; broadcast only if its measured size is small."""
    ids = Lookup.stored(df.select("doc_id"), ["doc_id"])
    return F.broadcast(ids.rows) if ids.is_small else ids.rows.hint("merge")


def _tokenize(text_col: str) -> Column:
    spaced = F.regexp_replace(F.lower(text_col), _UNSPACED_SCRIPT_PATTERN, " $0 ")
    return F.array_remove(F.split(spaced, _WORD_SEPARATOR_PATTERN), "")


def _min_matching_shingles(size: Column, threshold: float) -> Column:
    """Return how many of `size` shingles must match, allowing for floating-point error."""
    return F.ceil(size * threshold - 1e-9)


def _explode_shingles(texts: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Return one row per `shingle` with its `hash`, `keys` and `n_shingles` (counting repeats)."""
    last_start = F.greatest(F.size("words") - width, F.lit(0))
    words = [F.get("words", F.col("start") + offset) for offset in range(width)]
    return (
        texts.select(*keys, _tokenize("text").alias("words"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .select(
            *keys,
            (last_start + 1).alias("n_shingles"),
            F.xxhash64(*words).alias("hash"),
            F.concat_ws(" ", *words).alias("shingle"),
        )
    )


def _collect_shingle_widths(items: DataFrame) -> list[int]:
    """Collect the distinct widths, in words, of the items' shingles."""
    widths = items.select(F.size(F.split("shingle", " "))).distinct()
    return sorted(width for (width,) in widths.collect())


def _explode_document_shingles(texts: DataFrame, widths: list[int]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (_explode_shingles(texts, ["doc_id"], width) for width in widths),
    )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    return (
        benchmark.select("item_id", F.array_join(_tokenize("text"), " ").alias("text"))
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.col("text") != "")
        .withColumn("item", F.xxhash64("text"))
    )


def _build_sketch_index(hashes: DataFrame, threshold: float) -> DataFrame:
    """Index each item's sketch hashes with the minimum hit and shingle counts for a candidate."""
    templates = hashes.groupBy("hash").count().filter(F.col("count") > _TEMPLATE_ITEMS)
    item_window = Window.partitionBy("item")
    ranked = salted_join(hashes, templates, "hash", ["item"], "left").select(
        "item",
        "hash",
        F.count("*").over(item_window).alias("size"),
        F.row_number()
        .over(item_window.orderBy(F.asc_nulls_first("count"), "hash"))
        .alias("rank"),
    )
    size = F.col("size")
    partition = F.length(F.bin(size))
    lower = F.pow(F.lit(2), partition - 1)
    upper = F.pow(F.lit(2), partition) - 1
    sketch_length = F.least(
        upper - _min_matching_shingles(upper, threshold) + _MIN_HITS, size
    )
    allowed_misses = size - _min_matching_shingles(size, threshold)
    return ranked.filter(F.col("rank") <= sketch_length).select(
        "hash",
        "item",
        (sketch_length - allowed_misses).cast("int").alias("least_hits"),
        _min_matching_shingles(lower, threshold).cast("int").alias("least_shingles"),
    )


def _candidates(
    shingles: DataFrame, index: DataFrame, materialize: Materializer
) -> DataFrame:
    [(max_hash,)] = index.agg(F.max("hash")).collect()
    sketches = shingles.drop("shingle").filter(F.col("hash") <= F.lit(max_hash))
    if Lookup.stored(index, ["hash"]).is_small:
        hits = sketches.join(F.broadcast(index), "hash")
    else:
        hits = salted_join(
            materialize(_prefilter_hashes(sketches, index)), index, "hash", ["doc_id"]
        )
    return (
        hits.filter(F.col("n_shingles") >= F.col("least_shingles"))
        .groupBy("doc_id", "item", "least_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter(F.col("hits") >= F.col("least_hits"))
        .select("doc_id", "item")
    )


def _prefilter_hashes(sketches: DataFrame, index: DataFrame) -> DataFrame:
    """Drop most hashes missing from the index before shuffling, using a fixed-size bitmap."""
    word_idx = F.pmod(F.shiftright("hash", 6), F.lit(_FILTER_WORDS)).alias("word")
    bit_mask = F.expr("shiftleft(1L, int(hash & 63))")
    bitmap = index.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("bits"))
    probed = sketches.select("*", word_idx).join(F.broadcast(bitmap), "word")
    return probed.filter(F.col("bits").bitwiseAND(bit_mask) != 0).select(
        *sketches.columns
    )


def _compute_containment(
    candidates: DataFrame, items: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Compute exact containment for all candidate pairs, scanning each document only once."""
    doc_shingles = (
        _prefilter_hashes(shingles, items).select("doc_id", "shingle").distinct()
    )
    return (
        salted_join(candidates, items.drop("hash"), "item", ["doc_id"])
        .join(
            doc_shingles.withColumn("found", F.lit(True)), ["doc_id", "shingle"], "left"
        )
        .groupBy("doc_id", "item", "item_id")
        .agg((F.count("found") / F.count("*")).alias("containment"))
        .drop("item")
    )
