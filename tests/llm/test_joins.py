import pytest

from fadeline.llm.joins import most_frequent

DUPLICATE_COUNTS = [300, 40, 41, 2, 2, 2, 2, 2]


@pytest.mark.parametrize(
    "limit, taken", [(0, 0), (1, 1), (2, 1), (3, 3), (7, 3), (8, 8)]
)
def test_most_frequent_selects_only_complete_frequency_buckets(table, limit, taken):
    counts_df = table("key long, copies long", list(enumerate(DUPLICATE_COUNTS)))
    assert sorted(row.key for row in most_frequent(counts_df, limit).collect()) == list(
        range(taken)
    )
