"""Tokenizer loading and per-word result caching."""

import os
from collections.abc import Callable

from tokenizers import Tokenizer

# Per-worker cache limits on word count and word length. A full cache takes about 130 MB.
CACHE_MAX_WORDS = 1_000_000
CACHE_MAX_WORD_LENGTH = 40


def resolve_tokenizer_path(path: str) -> str:
    """Return the path to a tokenizer file, resolving a bare file name against ``TOKENIZER_DIR``."""
    if os.path.dirname(path):
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Give the full path of {path}, or set TOKENIZER_DIR to the folder that holds it."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], path)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache(dict):
    """Memoizes a per-word function. A full cache accepts no new entries, as frequent words are cached by then."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, word):
        result = self.function(word)
        if len(self) < CACHE_MAX_WORDS and len(word) <= CACHE_MAX_WORD_LENGTH:
            self[word] = result
        return result
