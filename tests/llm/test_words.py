from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fadeline.llm.words import Words
from tests.llm.brute_force import words_of


@given(st.lists(st.text("aaab\0é😀\x1c\xa0 \t\n\x0b\r", max_size=60), max_size=6))
@settings(deadline=None, database=None)
def test_splits_and_hashes_words_without_collisions(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    expected = list(map(words_of, texts))
    vocabulary, codes = words.encoded()
    assert vocabulary.take(codes).to_pylist() == sum(expected, [])
    assert words.lengths().tolist() == list(map(len, expected))
    assert (
        len(set(zip(codes, words.hashes())))
        == len(set(words.hashes()))
        == len(vocabulary)
    )


def test_long_words_with_shared_chunks_have_distinct_hashes():
    words = [
        "".join(chunks)
        for chunks in product(["abcdefgh", "abcdefgi", "\0" * 8], repeat=6)
    ]
    assert len(set(Words.of(pa.array(words)).hashes())) == len(words)
