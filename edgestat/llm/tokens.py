"""Byte-level BPE encoding with a public vocabulary, for counting and packing ids."""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def byte_bpe(path: str) -> Callable[[str], np.ndarray]:
    """The encoder of a rank file (base64 token and rank per line); the text
    ``<|endoftext|>`` becomes the id after the last rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
