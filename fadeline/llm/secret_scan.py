"""Credential detection using regex rules and a conditional random field (CRF) tagger."""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    xxhash64,
)

from fadeline.llm.batches import Columns, map_rows
from fadeline.llm.corpus import require, sanitised_text, with_struct_fields
from fadeline.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainModel
from fadeline.llm.secret_examples import Example, generate_examples
from fadeline.llm.secret_features import Tokens
from fadeline.llm.spans import FINDINGS_SCHEMA, Span, contains_pattern, build_findings
from fadeline.llm.words import as_bytes

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "tagged")

# Maps each kind to a regex whose last group captures the secret, and that group's minimum length.
_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}


def fit_tagger(
    docs: DataFrame, sample_texts: int = 3000, excerpt_chars: int = 100, seed: int = 42
) -> ChainModel:
    """Train a weakly supervised tagger on one excerpt from each of up to ``sample_texts`` texts.

    Excerpts are labelled by the regex rules and augmented with a synthetic secret or hard negative.
    A smaller corpus is oversampled, and an empty one trains on the synthetic values alone.
    """
    excerpts = sample_excerpts(docs, sample_texts, excerpt_chars, seed)
    contexts = [
        (
            text,
            [
                match.span(match.lastindex)
                for kind in _RULES
                for match in _find_rule_matches(text, kind)
            ],
        )
        for text in [*dict.fromkeys(excerpts), *[""] * (1 + len(excerpts) // 10)]
    ]
    examples = islice(cycle(contexts), max(sample_texts, len(contexts)))
    return fit_labelled(generate_examples(examples, seed))


def sample_excerpts(
    docs: DataFrame, max_texts: int, excerpt_chars: int, seed: int
) -> list[str]:
    """Sample one excerpt of ``excerpt_chars`` from each of up to ``max_texts`` distinct texts.

    Texts are hashed into ``max_texts`` buckets and each bucket keeps its lowest hash, so duplicates
    count once and the data collected to the driver does not grow with the number of partitions.
    """
    require(min(max_texts, excerpt_chars) >= 1, "the sample must not be empty")
    texts = docs.select(sanitised_text(docs).alias("text"))
    texts = texts.withColumn("draw", xxhash64("text", lit(seed)))
    start = pmod("draw", greatest(length("text") - excerpt_chars, lit(1))) + 1
    excerpts = texts.select(
        "draw", substring("text", start.cast("int"), excerpt_chars).alias("excerpt")
    )
    buckets = excerpts.groupBy(pmod("draw", lit(max_texts))).agg(
        min_by("excerpt", "draw")
    )
    return [excerpt for _, excerpt in sorted(buckets.collect())]


def fit_labelled(examples: Iterable[Example]) -> ChainModel:
    """Train a tagger on texts labelled with the start and end of each secret, in code points."""
    examples = list(examples)
    tokens = Tokens([text.encode() for text, _ in examples])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for (text, spans), text_start in zip(examples, tokens.text_starts):
        for start, end in spans:
            start_token = np.searchsorted(
                tokens.ends, text_start + len(text[:start].encode()), "right"
            )
            stop_token = np.searchsorted(
                tokens.starts, text_start + len(text[:end].encode())
            )
            tags[start_token:stop_token] = INSIDE
            tags[start_token:stop_token][:1] = BEGIN
    return ChainModel.fit(np.array(list(tokens.features())), tags, tokens.lengths)


def find_secrets(docs: DataFrame, tagger: ChainModel) -> DataFrame:
    """Add a ``spans`` column of detected secrets and a ``redacted`` column with them masked.

    Regex rules match assignments to names such as ``password``, access key ids and long hex
    strings. The tagger labels every token and adds a ``tagged`` span for each secret that the rules
    do not fully cover. Spans are sorted by start, then kind. Null and empty texts have no spans and
    are redacted to "".
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tagger.weights, tagger.transitions)
    )

    def scan_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = chunk["text"].to_pylist()
        spans_by_row = [[] for _ in texts]
        for kind, (pattern, _) in _RULES.items():
            for row in np.flatnonzero(contains_pattern(chunk["text"], pattern)):
                spans_by_row[row] += (
                    Span(kind, *match.span())
                    for match in _find_rule_matches(texts[row], kind)
                )
        for row, predicted in predict_spans(
            as_bytes(chunk["text"]), ChainModel(*broadcast_model.value)
        ):
            covered = np.zeros(len(texts[row]), bool)
            for span in spans_by_row[row]:
                covered[span.start : span.end] = True
            spans_by_row[row] += (
                Span("tagged", a, b, False)
                for a, b in predicted
                if not covered[a:b].all()
            )
        return build_findings(texts, spans_by_row, KINDS)

    return with_struct_fields(
        docs, map_rows(FINDINGS_SCHEMA, lambda: scan_chunk, text=sanitised_text(docs))
    )


def predict_spans(
    texts: Sequence[bytes], model: ChainModel
) -> Iterator[tuple[int, list]]:
    """Yield the index of each text with predicted secrets, and their spans in code points."""
    tokens = Tokens(texts)
    tags = model.decode(
        model.scores(tokens.features(), len(tokens.starts)), tokens.lengths
    )
    secret_tokens = np.flatnonzero(tags != OUTSIDE)
    text_indices = np.searchsorted(tokens.offsets, secret_tokens, "right") - 1
    for row in np.unique(text_indices):
        row_tokens = secret_tokens[text_indices == row]
        is_start = (tags[row_tokens] == BEGIN) | (np.diff(row_tokens, prepend=-2) > 1)
        byte_spans = np.c_[
            tokens.starts[row_tokens[is_start]],
            tokens.ends[row_tokens[np.roll(is_start, -1)]],
        ]
        leading_bytes = np.flatnonzero(np.frombuffer(texts[row], np.uint8) >> 6 != 0b10)
        yield row, np.searchsorted(
            leading_bytes, byte_spans - tokens.text_starts[row]
        ).tolist()


def _find_rule_matches(text: str, kind: str) -> Iterator[re.Match]:
    pattern, min_length = _RULES[kind]
    matches = re.finditer(pattern, text, re.ASCII)
    return (match for match in matches if len(match[match.lastindex]) >= min_length)
