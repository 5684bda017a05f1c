"""Byte-level BPE from a ``tokenizers`` JSON file, run by ``tiktoken``, which gives the same ids several times faster."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if printable, else from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(path: str) -> bytes:
    """The tokenizer file, to be passed on to tasks; refuses one whose ids are not in merge order."""
    data = Path(path).read_bytes()
    model = json.loads(data)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids must follow the order of merges")
    return data


LONG_BLANK = 100_000  # characters of white space in a row that exhaust the stack of the faster encoder


@lru_cache(maxsize=2)
def encoder(data: bytes) -> Callable[[str], list[int]]:
    """Text to ids; the names of special tokens in a text are ordinary text."""
    import tiktoken

    value = byte_of()
    ranks = {bytes(value[c] for c in token): rank for token, rank in json.loads(data)["model"]["vocab"].items()}
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    blank = re.compile(rf"\s{{{LONG_BLANK}}}")

    def encode(text: str) -> list[int]:
        if len(text) >= LONG_BLANK and blank.search(text):
            return _slow_encoder(data)(text)
        return fast(text)

    return encode


@lru_cache(maxsize=2)
def _slow_encoder(data: bytes) -> Callable[[str], list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
