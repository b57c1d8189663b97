"""Token ids and counts against the tokenizers library itself."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadlake.lake import new_workspace
from roadlake.llm.token_counts import TokenCounter, count_tokens
from roadlake.llm.token_files import TextEncoder, decode, encode, read_tokens, write_tokens

TEXTS = st.text(alphabet=st.one_of(st.sampled_from(" \n\t'.,aAbésß1²<|>\u0301\u00a0"), st.characters(codec="utf-8")))


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 50_000), st.integers(0, 3_000_000)), max_size=300))
def test_block_round_trip(ids):
    assert decode(*encode(np.array(ids, np.uint32)), len(ids)).tolist() == ids


def test_more_ids_than_two_bytes_hold():
    ids = np.arange(70_000, dtype=np.uint32)[::-1]
    assert (decode(*encode(ids), len(ids)) == ids).all()


def test_encoder_and_counter_agree_with_the_library(tokenizer_dir):
    byte_file, word_file = (os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    encoder, byte_level = TextEncoder(byte_file), Tokenizer.from_file(byte_file)
    counter, word_level = TokenCounter(word_file), Tokenizer.from_file(word_file)

    @settings(deadline=None, max_examples=500)
    @given(TEXTS)
    def agree(text):
        ids = byte_level.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes()
        assert counter.count(text) == len(word_level.encode(text, add_special_tokens=False).ids)

    agree()


def test_files_and_counts_of_odd_documents(spark, odd_rows, odd_docs, no_docs, tokenizer_dir):
    path, file = new_workspace(spark, "test-tokens"), os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    write_tokens(odd_docs, file, path, end_id=2, block_tokens=10)
    library, start, expected = Tokenizer.from_file(file), 0, []
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    found = read_tokens(spark, path).orderBy("start").collect()
    assert [(*row[:3], bytes(row[3])) for row in found] == expected

    empty = new_workspace(spark, "test-tokens")
    write_tokens(no_docs, file, empty, end_id=2)
    assert read_tokens(spark, empty).count() == 0

    word_file = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(word_file)
    counts = [(i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t, *_ in odd_rows]
    found = sorted(map(tuple, count_tokens(odd_docs, word_file).collect()))
    assert found == sorted((*row, row[2] > 2048) for row in counts)
