"""Locate and read vocabulary files for public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read ``path`` if given, otherwise ``default_name`` in the `TOKENIZER_DIR_ENV_VAR` directory.

    The contents are serialized with the tasks, so executors do not need a local copy of the file.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(f"give the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR}")
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
