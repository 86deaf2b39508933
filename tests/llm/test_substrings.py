from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from fadeline.llm.fm_index import FMIndex, WaveletTree
from fadeline.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.brute_force import words_of

SEQUENCES = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=30), min_size=1, max_size=5
)


def test_large_input_path_matches_brute_force_on_repetitive_text(
    documents, as_if_large
):
    rng = Random(4)
    texts = [" ".join(rng.choices("abcde", [9, 3, 2, 1, 1], k=60)) for _ in range(60)]
    cleaned_df = remove_repeated_passages(
        documents(texts), window_words=7, anchor_words=4
    )
    actual = [words_of(row.text) for row in sorted(cleaned_df.collect())]
    assert actual == brute_force.deduplicate_word_spans(texts, 7)


def test_preserves_whitespace_and_reports_removed_spans(documents):
    docs_df = documents(
        ["a b c d", "x\n\na b\tc y\nb c d z", "a b"], n_words=["stale"] * 3
    )
    cleaned_rows = sorted(remove_repeated_passages(docs_df, window_words=3).collect())
    assert [row.text for row in cleaned_rows] == ["a b c d", "x\n\ny\nz", "a b"]
    assert cleaned_rows[1][2:] == (9, 6, [(1, 4), (5, 8)])


@given(st.lists(st.integers(0, 20), min_size=1, max_size=200), st.integers(0, 20))
@settings(deadline=None, database=None)
def test_wavelet_tree_rank_matches_prefix_counts(symbols, symbol):
    positions = np.arange(len(symbols) + 1)
    ranks = WaveletTree(np.array(symbols), 21).rank(
        np.full_like(positions, symbol), positions
    )
    assert ranks.tolist() == [
        symbols[:position].count(symbol) for position in positions
    ]


@given(SEQUENCES, SEQUENCES, st.integers(1, 9))
@settings(deadline=None, database=None, max_examples=300)
def test_matching_statistics(sequences, patterns, depth):
    def flatten_with_lengths(seqs):
        return np.concatenate(seqs), np.array([len(seq) for seq in seqs])

    def get_truncated_suffixes(seqs):
        return [
            tuple(seq[start : start + depth])
            for seq in seqs
            for start in range(len(seq))
        ]

    indexed_suffixes = get_truncated_suffixes(sequences)
    substrings = {suffix[:n] for suffix in indexed_suffixes for n in range(depth + 1)}
    index = FMIndex(
        *flatten_with_lengths(sequences), np.arange(len(indexed_suffixes)), 4, depth
    )
    for suffix, length, position in zip(
        get_truncated_suffixes(patterns),
        *index.matching_statistics(*flatten_with_lengths(patterns))
    ):
        assert length == max(
            n for n in range(len(suffix) + 1) if suffix[:n] in substrings
        )
        assert position == (indexed_suffixes.index(suffix) if length == depth else -1)
