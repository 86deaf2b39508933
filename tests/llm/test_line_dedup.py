from random import Random

import pytest
from fadeline.llm.line_dedup import remove_similar_lines
from tests.llm import brute_force


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(documents):
    texts = ["a b c d\n\nD C B A A", "a b c d e\n\na b c", "a b c d e f\nb c x y"]
    results = sorted(
        remove_similar_lines(documents(texts, n_lines=["stale"] * 3)).collect()
    )
    assert [row[1:] for row in results] == [
        ("a b c d\n", 3, [2]),
        ("\na b c", 3, [0]),
        ("b c x y", 2, [0]),
    ]


@pytest.mark.parametrize("threshold", ["0.8", "0.55"])
def test_near_threshold_clusters_match_brute_force_on_large_data_paths(
    documents, as_if_large, threshold
):
    rng = Random(5)
    base_mutation_rate = 0.9 * (1 - float(threshold)) / 2

    def make_variant(size: int) -> str:
        rate = rng.uniform(0.3, 1.2) * base_mutation_rate
        word_ids = (
            rng.randrange(3 * size) if rng.random() < rate else n for n in range(size)
        )
        return " ".join(f"w{n}" for n in word_ids)

    sizes = [3, 6, 12, 30, 66, 132, 270]
    texts = ["\n".join(map(make_variant, rng.choices(sizes, k=4))) for _ in range(50)]
    result_df = remove_similar_lines(documents(texts), float(threshold))
    assert [
        row.text for row in sorted(result_df.collect())
    ] == brute_force.deduplicate_lines(texts, threshold)
