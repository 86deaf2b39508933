"""Minimal loaders for public subword vocabularies, used to measure how well they fit a text."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

from fadeline.errors import MissingInputError
from fadeline.llm.corpus import require

DEFAULT_FILE = "piece_bpe_32k.model"
MAX_FILE_BYTES = 64 * 2**20

# Pre-tokenisation regex that byte-level BPE applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, broadcast so that executors do not need the file."""

    suffix: str
    content: bytes

    def open(self) -> tuple[Encoder, np.ndarray]:
        """Return an encoder from words to token ids, and a mask of the byte-fallback ids."""
        return self._pieces() if self.suffix == ".model" else self._ranks()

    def _pieces(self) -> tuple[Encoder, np.ndarray]:
        model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
        ids = list(range(len(model)))
        is_fallback = np.logical_or(model.is_byte(ids), model.is_unknown(ids))
        return lambda words: model.encode(words, num_threads=1), is_fallback

    def _ranks(self) -> tuple[Encoder, np.ndarray]:
        entries = map(bytes.split, self.content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        model = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        is_fallback = np.zeros(model.n_vocab, bool)
        for token, rank in ranks.items():
            is_fallback[rank] = token.decode(errors="ignore").encode() != token
        return (
            lambda words: [model.encode_ordinary(f" {word}") for word in words],
            is_fallback,
        )


def read_vocabulary(file: str = DEFAULT_FILE, folder: str | None = None) -> Vocabulary:
    """Read a SentencePiece ``.model`` or ``.tiktoken`` file; ``folder`` defaults to TOKENIZER_DIR."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "."), file)
    if not path.is_file():
        raise MissingInputError(
            f"no vocabulary in {path}; name its folder or set TOKENIZER_DIR"
        )
    require(
        path.suffix in (".model", ".tiktoken"), f"{path} is no .model or .tiktoken file"
    )
    require(
        path.stat().st_size <= MAX_FILE_BYTES, f"{path} is too large for a vocabulary"
    )
    return Vocabulary(path.suffix, path.read_bytes())
