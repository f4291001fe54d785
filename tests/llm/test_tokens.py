"""Token counts, token files and BPE against the tokenizer libraries on whole texts."""

import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from urbanflow.llm import bpe, token_counts, token_files
from urbanflow.llm.common import new_folder
from urbanflow.llm.pretokens import PieceTable, library_encodings, pretokens


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_path):
    with open(ranks_path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


ANY_TEXT = st.text(alphabet=st.sampled_from(" \n\t \x1c\0ab'sZ9.,é你"), max_size=40)


@settings(max_examples=500, deadline=None)
@given(ANY_TEXT)
def test_pretokens_can_be_encoded_apart(library, reference, text):
    parts = pretokens(text)
    assert "".join(parts) == text
    encode = lambda t: library.encode(t, add_special_tokens=False).ids
    assert [i for p in parts for i in encode(p)] == encode(text)
    assert [i for p in parts for i in reference.encode_ordinary(p)] == reference.encode_ordinary(text)


@pytest.fixture(scope="module")
def fast_encoder(tokenizer_dir):
    vocabulary = token_counts.read_vocabulary(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return library_encodings(vocabulary, list, lambda parts: sum(parts, []))


@settings(max_examples=1000, deadline=None)
@given(ANY_TEXT | st.text(max_size=20) | st.text(alphabet="aeé ½٣'s\u0301ªⅣ", max_size=12).map(" ".__add__)
       | st.sampled_from(["<|endoftext|>", "a<|endoftext|> b", " <|endoftext|>"]))
def test_pieces_are_merged_as_by_the_whole_library(library, fast_encoder, text):
    assert [i for p in pretokens(text) for i in fast_encoder[p]] == library.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60) | st.text(alphabet="aab ", max_size=80).map(str.encode))
def test_pieces_merge_as_in_the_library(reference, encoder, piece):
    assert encoder.encode_piece(piece) == (reference._encode_single_piece(piece) if piece else [])


@pytest.fixture(scope="module")
def encoder(ranks_path):
    with open(ranks_path, "rb") as file:
        return bpe.BytePairEncoder(bpe.parse_ranks(file.read()))


def test_a_full_piece_table_starts_anew():
    table = PieceTable(len, limit=2)
    assert [table[p] for p in ("a", "bb", "ccc", "a", "d" * 100)] == [1, 2, 3, 1, 100]
    assert len(table) <= 2


@pytest.mark.parametrize("source", ["odd_docs", "documents"])
def test_token_counts(request, source, library, tokenizer_dir):
    docs = request.getfixturevalue(source)
    found = token_counts.count_tokens(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json")).collect()
    expected = []
    for row in docs.collect():
        n = len(library.encode(row["text"] or "", add_special_tokens=False).ids)
        expected.append((row["doc_id"], len((row["text"] or "").encode()), n, n > 1024))
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("source", ["odd_docs", "documents"])
def test_bpe_ids_and_round_trip(request, source, reference, ranks_path):
    docs = request.getfixturevalue(source)
    found = bpe.decode_ids(bpe.encode_texts(docs, ranks_path), ranks_path).collect()
    expected = [(r["doc_id"], reference.encode_ordinary(r["text"] or ""), (r["text"] or "").encode()) for r in docs.collect()]
    assert sorted((r["doc_id"], r["token_ids"], bytes(r["decoded"])) for r in found) == sorted(expected)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=50))
def test_packed_values_round_trip(values):
    control, data = token_files.pack(np.array(values, np.uint32))
    assert token_files.unpack(control, data, len(values)).tolist() == values
    assert len(control) == -(-len(values) // 4)


@pytest.mark.parametrize("source", ["odd_docs", "documents"])
def test_token_file(spark, request, source, library, tokenizer_dir):
    docs = request.getfixturevalue(source)
    folder = new_folder(spark, "test-tokens")
    token_files.write_tokens(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.json"), folder, block_tokens=5000)
    starts = token_files.block_starts(spark, folder)
    found = token_files.crc32(token_files.read_tokens(spark, folder)).join(starts, ["shard", "block"]).collect()
    at, expected = 0, []
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((row["doc_id"], at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted((r["doc_id"], r["block_start"] + r["offset"], r["n_tokens"], r["ids_crc32"]) for r in found) == expected


def test_empty_tables(spark, odd_docs, tokenizer_dir, ranks_path):
    none = odd_docs.where("false")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    folder = new_folder(spark, "test-tokens")
    token_files.write_tokens(none, path, folder)
    assert token_files.read_tokens(spark, folder).count() == 0
    assert token_counts.count_tokens(none, path).count() == 0
    assert bpe.decode_ids(bpe.encode_texts(none, ranks_path), ranks_path).count() == 0
