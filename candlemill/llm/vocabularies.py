"""Tokenizer file paths and text split points that preserve tokenization."""

import os
import re
from pathlib import Path

# A pre-token always ends where whitespace begins and where punctuation follows a letter or digit.
# Whether a position is a safe split point depends only on the two adjacent characters.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[.,;:!?/。，、])")


def get_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(directory, filename)
