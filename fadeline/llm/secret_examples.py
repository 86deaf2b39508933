"""Synthetic training examples for the secret tagger: random values inserted into real text.

Corpora contain few secrets and no labels for them. The tagger therefore learns ordinary text from
the corpus, and learns secrets and hard negatives (harmless look-alikes) from these examples.
"""

import uuid
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

Example = tuple[str, list[tuple[int, int]]]

_ALPHANUMERIC = ascii_letters + digits
# Publicly documented access token prefixes.
_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "ASIA",
)
_SECRET_NAMES = (
    "password",
    "pwd",
    "passphrase",
    "DB_PASS",
    "client_secret",
    "auth",
    "credentials",
)
_SECRET_NAMES += ("access_key", "PRIVATE_KEY", "apiKey", "session_token", "signing_key")
_NON_SECRET_NAMES = (
    "name",
    "user",
    "host",
    "path",
    "version",
    "id",
    "request_id",
    "date",
    "title",
    "mode",
)
_WORDS = (
    "data",
    "build",
    "report",
    "user",
    "main",
    "config",
    "index",
    "service",
    "cache",
    "reader",
)

_ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    '{name} = "{}"',
    "{name}: {}",
    '"{name}": "{}",',
    "--{name} {}",
)
_ASSIGNMENT_TEMPLATES += (
    "export {name}='{}'",
    "the {name} is {}",
    "<{name}>{}</{name}>",
    "my {name} is {}.",
)
_TOKEN_TEMPLATES = (
    "Authorization: Bearer {}",
    "https://{word}:{}@example.com",
    "{}",
    '"{}"',
    "{}.",
)
_NON_SECRET_TEMPLATES = (
    "{}",
    "{}",
    '"{}"',
    "{},",
    "{}.",
    "({})",
    "see {}",
    "https://example.com/{}",
)
_PROSE_TEMPLATES = (
    "the password is {}",
    "a secret {}",
    "the key {}",
    "token of {}",
    "bearer of {}",
)


def generate_examples(contexts: Iterable[Example], seed: int) -> Iterator[Example]:
    """Yield each context with a synthetic secret or hard negative inserted at a word boundary."""
    rng = Random(seed)
    for text, spans in contexts:
        words = [word for word in text.split() if word.isalpha()] or _WORDS
        is_secret = rng.random() < 0.45
        template, value = (
            _random_secret(rng) if is_secret else _random_hard_negative(rng, words)
        )
        prefix, suffix = template.replace("{word}", rng.choice(_WORDS)).split("{}")
        last_span_end = max([0, *(end for _, end in spans)])
        space_positions = [i for i in range(last_span_end, len(text)) if text[i] == " "]
        insert_at = rng.choice([*space_positions, len(text)])
        separator = rng.choice("  \n")
        head = f"{text[:insert_at]}{separator}{prefix}"
        new_spans = [(len(head), len(head) + len(value))] * is_secret
        yield f"{head}{value}{suffix}{separator}{text[insert_at:]}", spans + new_spans


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_secret(rng: Random) -> tuple[str, str]:
    assignment_template = rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice(_SECRET_NAMES)
    )
    any_template = rng.choice([assignment_template, rng.choice(_TOKEN_TEMPLATES)])
    match rng.randrange(8):
        case 0:
            return any_template, rng.choice(_PREFIXES) + _random_string(
                rng, _ALPHANUMERIC, 20, 48
            )
        case 1:
            return any_template, _random_string(
                rng, _ALPHANUMERIC + "+/", 24, 88
            ) + _random_string(rng, "=", 0, 2)
        case 2:
            parts = (
                _random_string(rng, _ALPHANUMERIC + "_-", 16, 70) for _ in range(3)
            )
            return any_template, "eyJ" + ".".join(parts)
        case 3:
            lines = (
                _random_string(rng, _ALPHANUMERIC + "+/", 64, 64)
                for _ in range(rng.randint(2, 5))
            )
            return (
                "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
                "\n".join(lines),
            )
        case 4:
            letters = rng.choice(["abcdef", "ABCDEF", ascii_lowercase, ascii_uppercase])
            return assignment_template, _random_string(rng, letters + digits, 16, 64)
        case 5:
            parts = (
                _random_string(rng, _ALPHANUMERIC, 3, 8)
                for _ in range(rng.randint(2, 3))
            )
            return assignment_template, rng.choice("!#$%&*@^").join(parts) + rng.choice(
                digits
            )
        case 6:
            return assignment_template, _random_string(
                rng, _ALPHANUMERIC, 7, 20
            ) + rng.choice(digits)
    return any_template, _random_string(rng, _ALPHANUMERIC, 24, 64)


def _random_hard_negative(rng: Random, words: list[str]) -> tuple[str, str]:
    if rng.random() < 0.2:
        return rng.choice(_PROSE_TEMPLATES), rng.choice(words)
    parts = rng.choices(_WORDS, k=rng.randint(2, 6))
    numbers = [str(rng.randrange(256)) for _ in range(rng.randint(3, 4))]
    values = (
        str(uuid.UUID(int=rng.getrandbits(128))),
        "".join(part.title() for part in parts),
        rng.choice("/_-.").join(parts) + rng.choice(["", "2", "_v1", "-2024"]),
        "_".join(parts).upper(),
        rng.choice(".-:").join(numbers),
        f"+{numbers[0]} ({numbers[1]}) 555-{_random_string(rng, digits, 4, 4)}",
        _random_string(rng, digits, 2, 19),
        f"{rng.choice(words)}.{numbers[0]}@{parts[0]}{rng.choice(digits)}.example.com",
        rng.choice(words),
    )
    assignment_template = rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice(_NON_SECRET_NAMES)
    )
    return rng.choice(
        [assignment_template, rng.choice(_NON_SECRET_TEMPLATES)]
    ), rng.choice(values)
