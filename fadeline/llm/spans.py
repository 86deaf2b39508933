"""Text spans, as half-open intervals of code points, and their redaction."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from fadeline.llm.batches import Columns

FINDINGS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>, redacted string"


class Span(NamedTuple):
    """A detected span. ``by_rule`` is true if a fixed pattern matched the unmodified text."""

    kind: str
    start: int
    end: int
    by_rule: bool = True


def contains_pattern(texts: pa.Array, pattern: str) -> list[bool]:
    """Return whether each text matches, as a linear-time prefilter for slower searches."""
    return pc.match_substring_regex(texts, pattern).to_pylist()


def build_findings(
    texts: Sequence[str], spans_by_text: Iterable[Iterable[Span]], kinds: Sequence[str]
) -> Columns:
    """Return each text's spans, sorted by start and then ``kinds`` order, and the redacted text."""
    sorted_spans = [
        sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))
        for spans in spans_by_text
    ]
    return {"spans": sorted_spans, "redacted": list(map(redact, texts, sorted_spans))}


def redact(text: str, ordered: Iterable[Span]) -> str:
    """Replace each span with a ``[KIND]`` placeholder. Overlapping spans share one placeholder."""
    parts, cursor = [], 0
    for span in ordered:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
