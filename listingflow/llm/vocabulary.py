"""Public tokenizer files, read once where a job is planned and sent along with its tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    """Content of a vocabulary file of a few megabytes."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id a line."""
    return {base64.b64decode(t): int(i) for t, i in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def spell(word: str) -> str:
    """``word`` in the letters of byte-level vocabularies."""
    return word.encode().decode("latin-1").translate(byte_letters())
