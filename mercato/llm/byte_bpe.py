"""Byte-level BPE by a sentencepiece model built from a rank file."""

from __future__ import annotations

import base64
import functools
import struct
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from mercato.llm.chunks import chunked

# The pieces that are encoded separately: contractions, words, numbers, symbols, white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# One printable character for each byte: itself if it is printable in Latin-1, else one from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
OTHERS = [b for b in range(256) if b not in PRINTABLE]
BYTE_CHARS = {b: chr(b) if b in PRINTABLE else chr(256 + OTHERS.index(b)) for b in range(256)}


def field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a message or string, an integer or a float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    n, size = value if isinstance(value, int) else len(value), b""
    while n > 127:
        size, n = size + bytes([n & 127 | 128]), n >> 7
    size += bytes([n])
    return bytes([number << 3]) + size if isinstance(value, int) else bytes([number << 3 | 2]) + size + value


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks.

    Pieces are scored by their negative rank, so the pair of lowest rank merges
    first. Text passes unchanged: no normalisation, no added or escaped blanks.
    """
    normal, unknown, bpe = 1, 2, 2
    pieces = [field(1, b"".join(BYTE_CHARS[b].encode() for b in token)) + field(2, float(-rank)) + field(3, normal)
              for rank, token in enumerate(vocabulary)]
    pieces.append(field(1, b"<unk>") + field(2, 0.0) + field(3, unknown))
    trainer = field(3, bpe) + field(4, len(pieces))
    normalizer = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(field(1, p) for p in pieces) + field(2, trainer) + field(3, normalizer)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line) by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


@functools.cache
def codec(path: str) -> tuple[Callable[[str], bytes], Callable[[bytes], bytes]]:
    """Encoder (text to ids as 32-bit integers) and decoder (to UTF-8) of a rank
    file; a Python worker builds them once."""
    vocabulary = read_ranks(path)
    model = SentencePieceProcessor(model_proto=sentencepiece_model(vocabulary))

    def encode(chunks: list[str]) -> list[bytes]:
        pieces = [PATTERN.findall(c) for c in chunks]
        ids = iter(model.encode([p.encode().decode("latin-1").translate(BYTE_CHARS) for ps in pieces for p in ps], num_threads=1))
        return [array("I", [i for _ in ps for i in next(ids)]).tobytes() for ps in pieces]

    def decode(ids: bytes) -> bytes:
        return b"".join(map(vocabulary.__getitem__, np.frombuffer(ids, np.uint32).tolist()))

    return chunked(encode), decode


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and ``ids`` (binary, little-endian unsigned 32-bit token ids) of every
    document. ``rank_file`` is a path on each executor.

    A NULL or empty text has no tokens. Repeated rows and NULL ids stay; other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(rank_file)[0]
        for batch in batches:
            ids = pa.array([encode(t.as_py() or "") for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], [id_col, "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids binary")


def decode_documents(encoded: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 bytes that its token ids stand for.

    NULL ids give NULL. A column named ``decoded`` is replaced.
    """
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(rank_file)[1]
        for batch in batches:
            texts = [None if x is None else decode(x) for x in (v.as_py() for v in batch.column(ids_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, decoded binary")
