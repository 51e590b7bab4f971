"""Preset settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

import os

from tripmill.errors import ConfigurationError
from tripmill.llm.byte_bpe import Vocabulary
from tripmill.llm.mixing import Mixture, cyclic_weights
from tripmill.llm.tokenizing import TokenizerSpec

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

MIXTURE = Mixture(cyclic_weights([3, 1, 2]), total_ratio=1.5, max_repeats=2)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.load(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> TokenizerSpec:
    """Load the lowercasing word tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    The end-of-document token has ID 1.
    """
    return TokenizerSpec.load(
        _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"),
        end_id=1,
        by_word=True,
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
