"""Tokenising texts by chunks whose ids are remembered."""

from __future__ import annotations

import re
from collections.abc import Callable

# White space as Unicode defines it, which the tokenizers' split patterns use.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A chunk takes the white space before it along. No piece of the split pattern reaches over its end.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Chunks that a Python worker remembers, about 100 MB of them. Half are the latest.
REMEMBERED = 400_000


def chunked(encode: Callable[[list[str]], list[bytes]]) -> Callable[[str], bytes]:
    """A function from a text to its token ids as unsigned 32-bit integers.

    ``encode`` turns a list of chunks into such ids. Most words of a corpus repeat,
    so each chunk is encoded once and looked up from then on. Chunks that have not
    been looked up for long are forgotten first.
    """
    known: dict[str, bytes] = {}
    older: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        nonlocal known, older
        chunks = CHUNK.findall(text)
        found = list(map(known.get, chunks))
        if None in found:
            if len(known) > REMEMBERED // 2:
                known, older = {}, known
            missing = set(chunks).difference(known)
            known.update((c, older[c]) for c in missing if c in older)
            if new := list(missing.difference(known)):
                known.update(zip(new, encode(new)))
            found = map(known.__getitem__, chunks)
        return b"".join(found)

    return ids
