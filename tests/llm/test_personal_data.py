"""Tests for PII detection. All addresses and numbers are synthetic."""

from hypothesis import given, settings
from fadeline.llm.personal_data import find_personal_data
from tests.llm.brute_force import sha256

OBFUSCATED_PII = [
    ("email", "jo.doe [at] example [dot] org"),
    ("email", "jo(AT)mail(DOT)example.org"),
    ("email", "jo dot doe at example dot org"),
    ("email", "jo_at_example_dot_org"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "jо@еxample.оrg"),
    ("email", "jo​@​example­.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot 2 dot one seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "Four 111 one one 11 1111–1111"),
    ("card", "𝟒111 1111 1111 111𝟏"),
    ("phone", "plus one (555) zero one zero-nine nіne nine nine"),
]
NON_PII_TEXTS = [
    "Look at example.org at one, or meet at the dot on the map.",
    "One plus two is three, and version 1.2.3 has 4111 1111 1111 1112 lines.",
    "Это обычный текст без адресов.",
]


def test_obfuscated_pii_spans_map_to_original_offsets(documents):
    texts = [f"😀 two​ ｘ, {obfuscated}; the end" for _, obfuscated in OBFUSCATED_PII]
    results = sorted(find_personal_data(documents(texts + NON_PII_TEXTS)).collect())
    for row, (kind, obfuscated) in zip(results, OBFUSCATED_PII):
        extra_matches = [
            (s.kind, row.text[s.start : s.end]) for s in row.spans if not s.by_rule
        ]
        assert extra_matches == [(kind, obfuscated)]
        assert row.redacted == f"😀 two​ ｘ, [{kind.upper()}]; the end"
    assert [(row.spans, row.redacted) for row in results[len(texts) :]] == [
        ([], t) for t in NON_PII_TEXTS
    ]


def test_keeps_rule_span_alongside_enclosing_obfuscated_span(documents):
    result = find_personal_data(
        documents(["jo dot doe@example.org"], spans=[0])
    ).first()
    assert result.spans == [("email", 0, 22, False), ("email", 7, 22, True)]
