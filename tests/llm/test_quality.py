import base64
import math
from collections import Counter
from random import Random

import pytest

from fadeline.errors import MissingInputError
from fadeline.llm import queries
from fadeline.llm.quality import DEFAULT_LIMITS, QualityLimits, assess_quality
from fadeline.llm.vocabularies import read_vocabulary

ENGLISH = (
    "Batteries lose a little of their capacity with every cycle, and the lab measures how fast "
    "this happens so that worn cells can be replaced before they fail in service."
)
RUSSIAN = (
    "Каждый цикл немного уменьшает ёмкость батареи, и в лаборатории измеряют, как быстро это "
    "происходит, чтобы заменить старые элементы до того, как они откажут в работе."
)
GREEK = (
    "Οι μπαταρίες χάνουν λίγη από τη χωρητικότητά τους σε κάθε κύκλο και το εργαστήριο μετρά πόσο "
    "γρήγορα συμβαίνει αυτό ώστε να αλλάζουν τα παλιά στοιχεία."
)


def test_quality_filter_agrees_with_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    assessed_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    counts = Counter(
        (row.quality, row.kept)
        for row in assessed_df.join(
            queries.read_table(spark, data_dir, "labels"), "doc_id"
        ).collect()
    )
    assert counts[1, False] == 0 and counts[0, False] > 20 * counts[0, True]


def test_reports_script_and_rejection_reason(documents):
    rng = Random(8)
    # The low-quality texts are synthetic.
    words = ENGLISH.split()
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(30)
    )
    emoji_text = " ".join(f"{word} {chr(0x1F400 + n)}" for n, word in enumerate(words))
    symbol_text = " ".join(
        word + rng.choice("#*$%&") * rng.randint(1, 3) for word in words
    )
    expected_by_text = {
        ENGLISH: ("Latin", None),
        RUSSIAN: ("Cyrillic", None),
        GREEK: ("Greek", None),
        base64_text: ("Latin", "short_tokens"),
        emoji_text: ("Latin", "byte_fallback"),
        " buy ".join(words): ("Latin", "low_entropy"),
        symbol_text: ("Latin", "symbols"),
        f"{ENGLISH} {ENGLISH}": ("Latin", "repetitive"),
        "电池 容量": ("Han", "too_short"),
    }
    actual = sorted(assess_quality(documents(list(expected_by_text))).collect())
    assert [(row.script, row.reason) for row in actual] == list(
        expected_by_text.values()
    )


def test_language_limits_override_script_limits(documents):
    docs_df = documents([ENGLISH] * 3, lang=["strict", "en", None])
    assessed_df = assess_quality(
        docs_df, bands=DEFAULT_LIMITS | {"strict": QualityLimits(1.0, 2.0, 0.1, 0.0)}
    )
    assert [row.reason for row in sorted(assessed_df.collect())] == [
        "long_tokens",
        None,
        None,
    ]


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"])
def test_token_metrics_match_full_text_tokenisation(documents, file):
    vocabulary = read_vocabulary(file)
    text = f"{ENGLISH} 🐘 {GREEK}"
    encode, is_fallback = vocabulary.open()
    tokens = encode([text])[0]
    equal_pairs = sum(math.comb(count, 2) for count in Counter(tokens).values())
    actual = assess_quality(documents([text]), vocabulary).first()
    assert actual.n_tokens == len(tokens)
    assert actual.chars_per_token == len(text.replace(" ", "")) / len(tokens)
    assert actual.fallback_share == is_fallback[tokens].mean() > 0
    assert actual.token_entropy == pytest.approx(
        math.log2(math.comb(len(tokens), 2) / equal_pairs)
    )


def test_missing_vocabulary_error_mentions_tokenizer_dir(tmp_path):
    with pytest.raises(MissingInputError, match="TOKENIZER_DIR"):
        read_vocabulary(folder=str(tmp_path))
