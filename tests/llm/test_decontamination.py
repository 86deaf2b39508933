import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from fadeline.llm.decontamination import drop_contaminated, min_substring_edit_distance
from tests.llm import brute_force


def plain_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def expected_matches(text, items, max_edit_percent=20):
    words = plain_words(text)
    word_counts, matches = Counter(words), {}

    def iter_match_distances(patterns):
        for pattern in patterns:
            max_edits = len(pattern) * max_edit_percent // 100
            if (
                pattern
                and sum(word not in word_counts for word in pattern) <= max_edits
            ):
                if (
                    edits := brute_force.min_edit_distance(pattern, words)
                ) <= max_edits:
                    yield edits

    for item_id, item in items:
        item_words = plain_words(item)
        ngrams = [item_words[i : i + 13] for i in range(len(item_words) - 12)]
        lines = [
            line
            for line in map(plain_words, (item or "").split("\n"))
            if len(line) >= 8
        ]
        if edits := list(iter_match_distances([item_words])) or list(
            iter_match_distances(ngrams + lines)
        ):
            matches[item_id] = min(edits)
    return frozenset(matches.items())


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def test_detects_contamination_regardless_of_case_punctuation_and_offset(
    documents, table
):
    items = [
        (1, "What is the capital of the largest country by area?"),
        (2, "世界上最大的国家是哪个"),
    ]
    contaminated = [
        "filler " * 400_000
        + "“WHAT is the capital-city of the largest\ncountry, by area”"
    ]
    contaminated += ["请问世界上最大国家是哪个呢"]
    clean = ["What is the capital of France?", "the largest country by area?"]
    docs_df = documents(contaminated + clean, edits=["kept as it is"] * 4)
    result_df = drop_contaminated(docs_df, table("item_id long, text string", items))
    assert sorted(result_df.collect()) == [
        (2, clean[0], "kept as it is"),
        (3, clean[1], "kept as it is"),
    ]


def test_drops_contaminated_documents_after_line_dedup_removes_inner_lines(
    spark, documents, table, tmp_path
):
    first, inner, last = (
        make_numbered_words("w", *span) for span in [(0, 8), (8, 30), (30, 34)]
    )
    item = f"{first}\n{inner}\n{last}"
    folder = str(tmp_path)
    table("item_id long, text string", [(1, item)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    texts = [
        f"{make_numbered_words(prefix, 0, 20)} {item} {make_numbered_words(prefix, 20, 40)}"
        for prefix in "ab"
    ]
    texts += [f"{make_numbered_words('c', 0, 20)} {last}"]
    docs_df = documents(
        texts, lang=["en"] * 3, source=["web"] * 3, n_chars=list(map(len, texts))
    )
    deduplicated_df = corpus_pipeline.line_dedup(spark, docs_df, folder)
    assert sorted(deduplicated_df.collect())[1].text == texts[1].replace(
        f"{inner}\n", ""
    )
    result_df = corpus_pipeline.decontamination(spark, deduplicated_df, folder)
    assert [row.doc_id for row in result_df.collect()] == [2]


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
@settings(deadline=None, database=None)
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(pattern, text) == brute_force.min_edit_distance(
        pattern, text
    )
