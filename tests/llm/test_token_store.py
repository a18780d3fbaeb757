import os
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.jobs import token_files
from shelfcast.llm.token_store import ParquetLayout, TokenStore, write_tokens
from shelfcast.llm.word_encoder import WordEncoder
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    documents,
    get_id_text_pairs,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
)

TEXT_FRAGMENTS = [
    *"aJIΣς'sé1.,^<| \n\x0b\x1c\x85 ̌̇",
    "<|endoftext|>",
    "word",
    "漢",
    "😀",
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


def encode_text(tokenizer, text):
    return tokenizer.encode(text, add_special_tokens=False).ids


def checksums(tokenizer, docs, eos_token_id=2):
    offset, rows = 0, []
    for doc_id, text in sorted(docs):
        ids = [*encode_text(tokenizer, text), eos_token_id]
        rows.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return rows


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = WordEncoder(tokenizer, capacity=6)
    for batch in (texts, texts[::-1]):
        assert encoder(pa.array(batch)).to_pylist() == [
            encode_text(tokenizer, text) for text in batch
        ]


def test_job_round_trips_tokenizer_output(spark, small_dir, tokenizer):
    table = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = checksums(tokenizer, zip(table["doc_id"], table["text"]))
    assert collect_sorted_rows(token_files(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_supports_selective_reads_on_edge_cases(
    spark, tmp_path, tokenizer, encoding, stored_as
):
    rows = (
        make_document_rows(generate_text(seed, 300) for seed in range(400))
        + make_edge_case_rows()
    )
    layout = ParquetLayout(
        encoding, row_group_bytes=16_000, page_bytes=4_000, page_rows=4
    )
    options = {"by_word": True, "metadata": ["lang", "n_tokens"], "layout": layout}
    write_tokens(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(), 2, **options
    )
    store = TokenStore.open(spark, str(tmp_path))

    expected = checksums(tokenizer, get_id_text_pairs(rows))
    assert collect_sorted_rows(store.checksums()) == expected
    index_df = store.index().select("doc_id", "start", "n_tokens", "metadata.n_tokens")
    assert sorted(map(tuple, index_df.collect())) == [
        (*row[:3], "extra") for row in expected
    ]
    assert "ids" not in index_df._jdf.queryExecution().executedPlan().toString()
    [doc] = store.documents(7, 7).collect()
    assert (doc.ids, doc.metadata.lang) == (
        [*encode_text(tokenizer, rows[7][1]), 2],
        "xa",
    )
    token_stream = [
        token_id
        for _, text in sorted(get_id_text_pairs(rows))
        for token_id in [*encode_text(tokenizer, text), 2]
    ]
    for start, end in [(1000, 90_000), (len(token_stream), len(token_stream) + 5)]:
        chunks = store.token_range(start, end).orderBy("start").collect()
        assert [token_id for chunk in chunks for token_id in chunk.ids] == token_stream[
            start:end
        ]

    file_metadata = [
        pq.read_metadata(path) for path in Path(tmp_path, "documents").glob("*.parquet")
    ]
    largest_file = max(file_metadata, key=lambda metadata: metadata.num_row_groups)
    ids_column = largest_file.row_group(0).column(largest_file.num_columns - 1)
    assert (
        largest_file.num_row_groups > 1
        and stored_as in ids_column.encodings
        and ids_column.has_offset_index
    )
    assert largest_file.row_group(0).column(0).has_column_index


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, tmp_path):
    rows = make_document_rows(["Two  Words\n", None])
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    docs = documents(spark, rows)
    with pytest.raises(ValueError, match="spacing"):
        write_tokens(docs, str(tmp_path), tokenizer_path, 50256, by_word=True)
    expected = checksums(
        Tokenizer.from_file(tokenizer_path), get_id_text_pairs(rows), 50256
    )
    assert (
        collect_sorted_rows(
            write_tokens(docs, str(tmp_path), tokenizer_path, 50256).checksums()
        )
        == expected
    )


def test_empty_table_overwrites_existing_store(spark, tmp_path):
    for texts in (["one"], []):
        write_tokens(
            documents(spark, make_document_rows(texts)),
            str(tmp_path),
            get_tokenizer_path(),
            2,
        )
        assert TokenStore.open(spark, str(tmp_path)).checksums().count() == len(texts)
