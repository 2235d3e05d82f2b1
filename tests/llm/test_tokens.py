import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, raise_error, when
from tokenizers import Tokenizer

from clinicmart.llm.jobs import token_counts, token_id_export
from clinicmart.llm.piece_tables import FrequentPieces, LengthTable
from clinicmart.llm.pretokens import PieceEncoder
from clinicmart.llm.token_counts import count_tokens
from clinicmart.llm.token_files import read_token_files, write_token_files
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.corpus import (
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sdA7.<>|é漢😀́\x00",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "\n\n",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


def binary(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer):
    return PieceEncoder(tokenizer.to_str(), cache_generation=20)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(TEXTS, max_size=5))
def test_piecewise_encoding_matches_full_text_encoding(
    forgetful_encoder, library_ids, texts
):
    ids, offsets = forgetful_encoder.encode_texts(binary(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(library_ids, texts)
    )


def test_splits_plain_text_into_individual_pretokens(forgetful_encoder):
    pieces, _ = forgetful_encoder.split(binary(["It's 42km,  away.\nNext"]))
    assert pieces.to_pylist() == [
        b"It",
        b"'s",
        b" 42",
        b"km",
        b",",
        b" ",
        b" away",
        b".",
        b"\n",
        b"Next",
    ]


def test_multiscript_encoding_matches_reference_tokenizer(
    forgetful_encoder, library_ids
):
    texts = [f"{char}'s th{char}e {char * 3}" for char in map(chr, range(0x600))]
    ids, offsets = forgetful_encoder.encode_texts(binary(texts))
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("special", ["MASK", " "])
def test_matches_special_token_inside_word(tokenizer, special):
    extended_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    extended_tokenizer.add_special_tokens([special])
    ids, _ = PieceEncoder(extended_tokenizer.to_str()).encode_texts(
        binary(["an unMASKed word"])
    )
    assert (
        ids.tolist()
        == extended_tokenizer.encode("an unMASKed word", add_special_tokens=False).ids
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    ids, _ = PieceEncoder(tokenizer_json).encode_texts(
        binary(["Two-part WORDS, 12 of them"])
    )
    expected = Tokenizer.from_str(tokenizer_json).encode(
        "Two-part WORDS, 12 of them", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


def test_length_table_lookup_requires_exact_byte_match():
    table = LengthTable(
        binary([" the", "123456789abcdef", "123456789abcdefg"]), np.array([1, 7, 8]), 8
    )
    lookup_keys = [
        " the",
        " the\x00",
        " th",
        "123456789abcdef",
        "123456789abcdeF",
        "123456789abcdefg",
    ]
    assert table.look_up(binary(lookup_keys)).tolist() == [1, 0, 0, 7, 0, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", "b", " the\x00"]), max_size=12),
    st.integers(1, 9),
    st.randoms(),
)
def test_retains_piece_twice_as_frequent_as_colliding_pieces(
    colliding_pieces, batch_size, rng
):
    pieces = colliding_pieces + [" the"] * (2 * len(colliding_pieces) + 2)
    sketch = FrequentPieces(bits=0)
    rng.shuffle(pieces)
    for start in range(0, len(pieces), batch_size):
        sketch.add(binary(pieces[start : start + batch_size]))
    assert sketch.leaders().to_pylist() == [b" the"]


def test_frequent_pieces_exclude_singletons_and_long_pieces():
    sketch = FrequentPieces(bits=10)
    for pieces in (
        [],
        ["once", "é\x00", "é\x00"],
        ["123456789abcdef", "123456789abcdefg"] * 3,
    ):
        sketch.add(binary(pieces))
    assert sorted(sketch.leaders().to_pylist()) == [
        b"123456789abcdef",
        "é\x00".encode(),
    ]


def test_builds_length_table_without_reading_past_sample(spark, library_ids):
    text_col = when(col("id") < 500, lit(generate_text(1))).otherwise(
        raise_error(lit("read too far"))
    )
    counts_df = count_tokens(
        spark.range(0, 1000, numPartitions=4).withColumn("text", text_col),
        sample_docs=3,
    )
    assert to_multiset(counts_df.filter("id < 500").select("n_tokens")) == {
        (len(library_ids(generate_text(1))),): 500
    }


@pytest.mark.parametrize(
    "table", [{}, {"table_bits": 3}, {"table_bits": 0}, {"sample_docs": 0}]
)
def test_token_counts_are_exact_for_any_length_table_config(
    odd_documents, library_ids, table
):
    counts_df = count_tokens(odd_documents, **table)
    assert counts_df.columns == [*odd_documents.columns, "n_tokens"]
    assert "Exchange" not in get_executed_plan(counts_df)
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        (row[0], len(library_ids(row[1]))) for row in make_edge_case_rows()
    )


def test_sample_corpus_counts_and_export_match_reference_tokenizer(
    spark, sample_tables, library_ids
):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_tables, "documents")
    )
    encoded_docs = [np.array([*library_ids(text), 0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    assert to_multiset(token_id_export(spark, sample_tables)) == to_multiset(
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), ids, offset in zip(rows, encoded_docs, offsets)
    )
    assert to_multiset(token_counts(spark, sample_tables)) == to_multiset(
        (doc_id, len(text.encode()), len(ids) - 1, len(ids) - 1 > 1024)
        for (doc_id, text), ids in zip(rows, encoded_docs)
    )


def test_edge_case_documents_round_trip_with_small_files_and_orphaned_output(
    spark, odd_documents, library_ids, tmp_path
):
    output_dir = tmp_path / "a corpus"
    write_token_files(odd_documents, str(output_dir), end_id=50256, file_tokens=100)
    written_files = list(output_dir.glob("ids/*.s8b"))
    # Simulate a partial file left by a task on a lost executor.
    (output_dir / "ids" / "000000-0000-lost.s8b").write_bytes(
        written_files[0].read_bytes()[:20]
    )

    rows = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert len(written_files) > 4
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in make_edge_case_rows() if row[0] is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert to_multiset(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == to_multiset(
        (doc_id, *library_ids(text), 50256)
        for doc_id, text, *_ in make_edge_case_rows()
    )


def test_unsorted_export_preserves_input_order(spark, tmp_path):
    descending_df = create_numbered_documents(
        spark, [generate_text(seed, 5) for seed in range(30)]
    ).orderBy("doc_id", ascending=False)
    result = token_id_export(
        spark, {"documents": descending_df}, output=tmp_path, sort=False
    ).collect()
    assert [row.doc_id for row in sorted(result, key=lambda row: row.start)] == list(
        range(29, -1, -1)
    )


def test_empty_input_returns_no_rows(spark, no_documents):
    assert token_counts(spark, {"documents": no_documents}).isEmpty()
    assert token_id_export(spark, {"documents": no_documents}).isEmpty()
