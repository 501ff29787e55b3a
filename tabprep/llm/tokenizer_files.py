"""Tokenizer vocabulary files: read once by the driver, loaded once per worker.

The file's bytes travel with the task, so executors need no copy of the file.
"""

from __future__ import annotations

import base64
import functools
import os


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def load_tokenizer(content: bytes):
    """A ``tokenizers`` model from the content of its JSON file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content.decode("utf-8"))


@functools.lru_cache(maxsize=2)
def load_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the content of a rank file (base64 and rank per line)."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}
