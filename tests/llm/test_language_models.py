import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit
from fadeline.llm.ppm import ppm_scores
from fadeline.llm.unigram import unigram_scores
from tests.llm import brute_force
from tests.llm.brute_force import lower, words_of


def expected_unigrams(texts, train_mask):
    token_lists = [[*words_of(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_train in zip(token_lists, train_mask)
        if is_train
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in token_lists:
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), round(score, 4)


@pytest.mark.parametrize("order", [2, 6])
def test_ppm_scores_match_brute_force_without_broadcast(documents, as_if_large, order):
    rng = Random(9)
    texts = ["".join(rng.choices("aAbc é", k=rng.randint(0, 80))) for _ in range(40)]
    texts += [None, "unseen 😀"]
    results = sorted(ppm_scores(documents(texts), col("doc_id") < 30, order).collect())
    scorer = brute_force.train_ppm_scorer(texts[:30], order)
    assert [row.score for row in results] == pytest.approx(
        [scorer(text) for text in texts]
    )


def test_unigram_scores_match_brute_force_without_broadcast(documents, as_if_large):
    rng = Random(10)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(30))
        for _ in range(40)
    ]
    results = sorted(unigram_scores(documents(texts), col("doc_id") < 30).collect())
    expected = expected_unigrams(texts, [doc_id < 30 for doc_id in range(40)])
    assert [(*row[3:6], round(row.score, 4)) for row in results] == list(expected)


def test_ppm_escape_and_exclusion_match_hand_computed_values(documents):
    results = sorted(
        ppm_scores(documents(["ab", "b"]), col("doc_id") == 0, order=2).collect()
    )
    # "b" escapes from the start context (1/2); excluding "a" leaves 2 counts and 3 escapes (1/5).
    # The end-of-text symbol then follows "b", as seen in training (1/2).
    assert [10**row.score for row in results] == pytest.approx([1 / 8, 1 / 20])


def test_untrained_ppm_scores_eight_bits_per_byte(documents):
    results = ppm_scores(documents(["abc", None]), lit(None)).collect()
    assert [row.bits_per_byte for row in results] == pytest.approx([8, 8])
