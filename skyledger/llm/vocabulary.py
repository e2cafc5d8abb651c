"""Helpers for locating and reading the vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 * 1024**2


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return str(Path(folder) / filename)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising `ValueError` if it is too large to serialize with every task."""
    if (size := Path(path).stat().st_size) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} has {size} bytes; a vocabulary may have {MAX_VOCABULARY_BYTES}."
        )
    return Path(path).read_bytes()
