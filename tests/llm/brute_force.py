"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import xxhash


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def simhash(text: str | None) -> int:
    words = words_of(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def connected_components(nodes, has_edge) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a in nodes:
        for b in nodes:
            if components[a] is not components[b] and has_edge(a, b):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return components


def deduplicate_word_spans(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    seen, results = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            if (ngram := tuple(words[start : start + window_size])) in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        results.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return results


def deduplicate_lines(texts: list[str | None], threshold: str = "0.8") -> list[str]:
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            words = set(words_of(lower(line)))
            overlaps = ((len(words & other), len(words) + len(other)) for other in seen)
            if not words or all(
                n * denominator < numerator * (total - n) for n, total in overlaps
            ):
                retained_lines.append(line)
            seen.append(words)
        results.append("\n".join(retained_lines))
    return results


def min_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def compute_quality_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated),
        failed,
    )


def train_ppm_scorer(train_texts: list[str | None], order: int):
    """Train a PPM model and return a function that computes the log10 probability of a text."""

    def iter_context_pairs(text):
        data = b"\xff" * order + lower(text).encode() + b"\xfe"
        return ((data[i - order : i], data[i]) for i in range(order, len(data)))

    trie = defaultdict(Counter)
    for text in train_texts:
        for context, symbol in iter_context_pairs(text):
            for backoff in range(order + 1):
                trie[context[backoff:]][symbol] += 1

    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            if counts := trie[context[backoff:]]:
                total = sum(
                    n for sym, n in counts.items() if sym not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(compute_probability(*pair)) for pair in iter_context_pairs(text)
    )


def _extract_digits(match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_luhn_valid(digits: list[int]) -> bool:
    values = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_rule_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if kind not in ("email", "ip") or "." in (text or "")
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_span_digest(text: str | None, rules: dict) -> tuple:
    spans = find_rule_spans(text, rules)
    counts = Counter(kind for kind, _, _ in spans)
    return *(counts[kind] for kind in rules), sha256(
        ",".join("%s:%d:%d" % span for span in spans)
    )
