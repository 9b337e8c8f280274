import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import tokenize
from tillstream.llm.arrays import pack_binary, iter_text_slices, unpack_binary
from tillstream.llm.words import BASE, RollingHash, Words, split_terms, split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def spelled(words: Words) -> list[list[str]]:
    tokens = [
        bytes(words.data[start:][:length]).decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@hypothesis_settings
@given(st.lists(st.text("aaaaab\x00é🙂\x1c  \t\n\v\f\r", max_size=60), max_size=6))
def test_words_and_hashes_are_consistent_with_regex_tokenizer(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert spelled(words) == [tokenize(text) for text in texts]
    tokens = sum(spelled(words), [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_word_hash_depends_on_chunk_order_and_suffix():
    chunk_a, chunk_b = "a" * 8, "b" * 8
    words = [
        chunk_a + chunk_b,
        chunk_b + chunk_a,
        chunk_a * 99 + "x",
        chunk_a * 99 + "y",
        "a",
        "a\x00",
    ]
    assert len(set(split_words(pa.array(words)).hashes())) == len(words)


def test_terms_ignore_case_and_punctuation():
    assert spelled(split_terms(pa.array(["“ÉTÉ”—it's 3.5、ok?", "…"]))) == [
        ["été", "it", "s", "3", "5", "ok"],
        [],
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1), min_size=3, max_size=20))
def test_rolling_hash_matches_polynomial_hash_of_each_window(tokens):
    starts = range(len(tokens) - 2)
    expected = [
        sum(token * BASE**i for i, token in enumerate(tokens[start:][:3])) % 2**64
        for start in starts
    ]
    assert (
        RollingHash(np.array(tokens, np.uint64)).of(np.array(starts), 3).tolist()
        == expected
    )


def test_binary_packing_round_trips_and_slices_do_not_split_texts():
    values, offsets = unpack_binary(
        pack_binary(np.arange(5), np.array([0, 1, 3, 3, 5]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4], [0, 2, 2, 4])
    assert list(iter_text_slices(pa.array(["ab", "c" * 9, "", "d"]), 4)) == [
        slice(0, 2),
        slice(2, 4),
    ]
