import pytest

from fadeline.errors import BadInputError
from fadeline.llm import language
from fadeline.llm.language import fit_dictionaries, identify_language

ENGLISH = b"the weather is fine today and the children are playing in the garden behind the house"
GERMAN = (
    b"das wetter ist heute gut und die kinder spielen im garten hinter dem alten haus"
)


def test_identifies_language_from_full_text(documents):
    text = (ENGLISH * 100 + GERMAN * 3000).decode().upper()
    result = identify_language(
        documents([text], language=[7]), {"en": ENGLISH, "de": GERMAN}
    ).first()
    assert result.language == "de"


def test_tie_is_undetermined_with_first_sorted_language_as_candidate(documents):
    result = identify_language(
        documents([ENGLISH.decode()]), {"b": ENGLISH, "a": ENGLISH}
    ).first()
    assert result[2:] == ("und", "a", 0.0)


@pytest.mark.parametrize(
    "dictionaries, expected", [({}, "und"), ({"en": ENGLISH}, "en")]
)
def test_handles_fewer_than_two_languages(documents, dictionaries, expected):
    assert (
        identify_language(documents([ENGLISH.decode()]), dictionaries).first().language
        == expected
    )


def test_fit_dictionaries_enforces_size_and_language_limits(documents, monkeypatch):
    texts = [f"{'abcdefgh'[n % 8] * 50} {n}" for n in range(200)] + [
        "123",
        "unlabelled",
        "b",
    ]
    docs_df = documents(texts, lang=["a"] * 200 + ["digits", None, "b"])
    dictionaries = fit_dictionaries(docs_df, sample_texts=5, excerpt_chars=10)
    assert {name: len(content) for name, content in dictionaries.items()} == {
        "a": 54,
        "b": 1,
    }
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(BadInputError):
        fit_dictionaries(docs_df)
