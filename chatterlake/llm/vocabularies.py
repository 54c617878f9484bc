"""Read the vocabulary files of pretrained tokenizers on the driver."""

import base64
import os
from pathlib import Path

MAX_FILE_BYTES = 64 << 20
"""Vocabularies are sent to every task. Published ones are a few megabytes, so much larger files are rejected."""


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, filename)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line holds a base64-encoded token and its rank, which is also its token ID."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, read_entries(path))
    }


def read_entries(path: str | Path) -> list[bytes]:
    """Read the non-blank lines of a vocabulary file."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return [line for line in Path(path).read_bytes().splitlines() if line.strip()]
