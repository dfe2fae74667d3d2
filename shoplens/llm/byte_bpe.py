"""Byte-level tokens of a rank file, for texts of any shape."""

from __future__ import annotations

import base64
import re
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import tiktoken

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the split pattern sees it, in runs that its look-ahead would need a deep stack for.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens of a rank file: on each line a token in base64 and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def plain_ids(coder: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text in which added tokens are ordinary characters.

    A very long run of white space is merged on its own. As the split pattern does, its last character is left to the
    word behind it.
    """
    if len(text) < 10_000:
        return coder.encode_ordinary(text)
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[done : run.start()])
        ids += coder._encode_single_piece(text[run.start() : end])
        done = end
    return ids + coder.encode_ordinary(text[done:])
