"""Detect plain and obfuscated PII: email addresses, IP addresses, card and phone numbers."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from fadeline.llm.batches import Columns, map_rows
from fadeline.llm.corpus import sanitised_text, with_struct_fields
from fadeline.llm.deobfuscation import RewrittenText, Transducer, build_transducers
from fadeline.llm.spans import FINDINGS_SCHEMA, Span, contains_pattern, build_findings

KINDS = ("email", "ip", "card", "phone")

_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER_PATTERN = "[0-9@]"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the ``spans`` of personal data in each text, and the ``redacted`` text.

    Detection runs in two passes: on the original text (``by_rule``), and after transducers have
    normalised homoglyphs, spelled-out digits and obfuscated "@" and ".". Second-pass spans are
    mapped back to source offsets and added unless the first pass found an identical span.
    Spans are ordered by start, then kind. Null and empty texts have none and are redacted to "".
    """
    transducers = build_transducers()

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist()
        spans_by_row = [
            list(find_identifiers(text)) if is_candidate else []
            for text, is_candidate in zip(
                texts, contains_pattern(chunk["text"], _PREFILTER_PATTERN)
            )
        ]
        for spans, rewrites in zip(
            spans_by_row, _apply_transducers(chunk["text"], texts, transducers)
        ):
            rule_spans = set(spans)
            spans += (
                s._replace(by_rule=False)
                for s in _find_obfuscated_identifiers(rewrites)
                if s not in rule_spans
            )
        return build_findings(texts, spans_by_row, KINDS)

    return with_struct_fields(
        docs, map_rows(FINDINGS_SCHEMA, lambda: scan_chunk, text=sanitised_text(docs))
    )


def find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost, non-overlapping matches of each kind that pass validation."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching each local part backwards from its "@".

    A forward search would take quadratic time on long words.
    """
    prev_email_end = prev_host_start = 0
    for host in _HOST.finditer(text):
        if mailbox := _MAILBOX.match(
            text[max(prev_email_end, prev_host_start) : host.start()][::-1]
        ):
            yield Span("email", host.start() - mailbox.end(), host.end())
            prev_email_end = host.end()
        prev_host_start = host.start()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _apply_transducers(
    column: pa.Array, texts: Sequence[str], transducers: Sequence[Transducer]
) -> list[list[RewrittenText]]:
    """Apply the transducers in order and return, per text, the rewrites that changed it."""
    rewrites_by_row, texts = [[] for _ in texts], list(texts)
    for transducer in transducers:
        rows = [
            row
            for row, is_candidate in enumerate(
                contains_pattern(column, transducer.hint)
            )
            if is_candidate
        ]
        for row in rows:
            if (rewritten := transducer.apply(texts[row])).edits:
                rewrites_by_row[row].append(rewritten)
                texts[row] = rewritten.text
        if rows:
            column = pa.array(texts, column.type)
    return rewrites_by_row


def _find_obfuscated_identifiers(rewrites: Sequence[RewrittenText]) -> Iterator[Span]:
    for kind, start, end, _ in find_identifiers(rewrites[-1].text) if rewrites else ():
        for rewritten in reversed(rewrites):
            start, end = rewritten.source_span(start, end)
        yield Span(kind, start, end)
