"""Token ids in ORC files that can be read by stripe and searched by document."""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from mercato.llm.byte_bpe import BYTE_CHARS
from mercato.llm.prefix import prefix_sums
from mercato.session import materialise

# Kinds of ASCII bytes, one bit each. Other bytes have none, so no chunk begins with them unless a text does.
LETTER, DIGIT, BLANK, MARK = 1, 2, 4, 8
KINDS = [0 if b > 127 else LETTER if chr(b).isalpha() else DIGIT if chr(b).isdigit() else BLANK if b in b"\t\n\v\f\r " else MARK
         for b in range(256)]
# In the upper half of each byte's entry, the kinds before which a chunk may end after it.
ENDS = {LETTER: DIGIT | BLANK | MARK, DIGIT: LETTER | BLANK | MARK, BLANK: 0, MARK: BLANK, 0: DIGIT | BLANK | MARK}
TABLE = bytes(ENDS[kind] << 4 | kind for kind in KINDS)
# The last three bytes of white space beyond ASCII (two for the first two characters).
WIDE_BLANKS = [int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))]
# A line's end, then Latin letters or digits with the blank before them. Byte-level tokenizers split there only.
PLAIN = "\\A\n? ?([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+|[0-9]+)\\z"
# Bytes of chunks and their ids that a Python worker remembers, some hundred thousand words.
REMEMBERED = 32_000_000
# Bytes of text encoded at a time, and words merged at a time. They bound a worker's memory.
PART, WORDS = 16_000_000, 10_000


def split_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The chunks of all texts, and the number of chunks before each text and after the last.

    A chunk ends after a letter or digit that something else follows, and before
    white space. No piece of a byte-level tokenizer's split pattern reaches over its end.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2].slice(offsets[0], offsets[-1] - offsets[0])
    offsets, text = offsets - offsets[0], np.frombuffer(data, np.uint8)
    kinds = np.frombuffer(data.to_pybytes().translate(TABLE), np.uint8)
    cut = np.zeros(len(text) + 1, bool)
    np.not_equal(kinds[:-1] >> 4 & kinds[1:], 0, out=cut[1:-1])
    # Beyond ASCII, a chunk may end after Latin letters, and before white space after all but white space.
    at = np.flatnonzero(cut[:-1] & np.concatenate([[False], text[:-1] > 127]))
    third, second, last = (text[at - k].astype(np.int32) for k in (3, 2, 1))
    pair = second << 8 | last
    latin = (second >= 0xC3) & (second <= 0xC9) & (pair != 0xC397) & (pair != 0xC3B7)
    space = np.isin(pair, WIDE_BLANKS) | np.isin(third << 16 | pair, WIDE_BLANKS)
    cut[at] = latin | (kinds[at] & BLANK > 0) & ~space
    cut[offsets] = True
    edges = np.flatnonzero(cut).astype(np.int32)
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), data), np.searchsorted(edges, offsets)


def chunk_encoder(path: str) -> Callable[[pa.StringArray], pa.ListArray]:
    """Encoder of chunks by a byte-level BPE tokenizer file.

    Plain words are split already, so the tokenizer takes many of them as one text and
    only merges them. All other chunks take its whole chain.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer, merger = Tokenizer.from_file(path), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = merger.encode_special_tokens = True  # the names of special tokens in a text are ordinary text
    merger.pre_tokenizer = CharDelimiterSplit(BYTE_CHARS[0])  # no plain word holds a zero byte
    size = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, i in tokenizer.get_vocab().items():
        size[i] = len(token)  # a token has a character for each byte

    def merged(words: pa.StringArray) -> pa.ListArray:
        """Ids of each word, found by the bytes that the tokens stand for."""
        text = "\0".join(words.to_numpy(zero_copy_only=False)).replace("\n", "\n\0")
        pieces = text.encode().decode("latin-1").translate(BYTE_CHARS)
        ids = np.array(merger.encode_batch_fast([pieces], add_special_tokens=False)[0].ids, np.int32)
        ends = np.cumsum(pc.binary_length(words).to_numpy())
        return pa.ListArray.from_arrays(np.append(0, np.searchsorted(np.cumsum(size[ids]), ends, "right")).astype(np.int32), ids)

    def encode(chunks: pa.StringArray) -> pa.ListArray:
        plain = pc.match_substring_regex(chunks, PLAIN)
        words, others = chunks.filter(plain), chunks.filter(pc.invert(plain)).to_pylist()
        ids = [merged(words.slice(i, WORDS)) for i in range(0, len(words), WORDS)]
        ids.append(pa.array([e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)], pa.list_(pa.int32())))
        # Back to the order of the chunks: stable sorting puts the plain ones first as well.
        return pa.concat_arrays(ids).take(pa.array(np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))))

    return encode


@functools.cache
def encoder(path: str) -> Callable[[pa.StringArray], pa.ListArray]:
    """Encoder of texts by a byte-level BPE tokenizer file; a Python worker loads it once.

    Most words of a corpus repeat, so each chunk is encoded once and looked up from
    then on. Chunks that are seldom used are forgotten first.
    """
    encode = chunk_encoder(path)
    known, ids, uses = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())), np.zeros(0)

    def run(texts: pa.StringArray) -> pa.ListArray:
        nonlocal known, ids, uses
        chunks, starts = split_chunks(texts)
        n = len(known)
        coded = pa.concat_arrays([known, chunks]).dictionary_encode()
        known, codes = coded.dictionary, coded.indices.slice(n)
        ids = pa.concat_arrays([ids, encode(known.slice(n))])
        found = ids.take(codes)
        uses = np.append(uses / 2, np.zeros(len(known) - n)) + np.bincount(codes.to_numpy(), minlength=len(known))
        while known.nbytes + ids.nbytes > REMEMBERED:
            most = np.argpartition(uses, len(uses) // 2)[len(uses) // 2 + 1:]
            known, ids, uses = known.take(pa.array(most)), ids.take(pa.array(most)), uses[most]
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(starts)), found.values)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``doc_id`` and ``tokens`` (with ``end_id`` at the end) as ORC files
    in ascending id order.

    ORC stores the ids run-length encoded in stripes, which readers take in
    parallel. The row index and Bloom filter on ``doc_id`` let a search for
    single documents skip all other stripes and row groups.

    Documents are dealt out by id before they are encoded, so text moves and
    token lists do not. A NULL or empty text has the end id alone. Repeated rows
    stay, NULL ids come first, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        for batch in batches:
            rows = max(1, PART * batch.num_rows // max(1, batch.nbytes))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                ids = encode(part.column(1).fill_null("").cast(pa.string()))
                offsets = ids.offsets.to_numpy()
                tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
                ends = offsets + np.arange(len(offsets), dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, tokens)], ["doc_id", "tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
    (ordered.mapInArrow(run, f"doc_id {id_type}, tokens array<int>")
            .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(path))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold of each document: ``doc_id``, ``n_tokens``, ``ids_crc32``
    (over the ids as little-endian unsigned 32-bit integers) and ``start``, the
    number of ids of all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(1)
            at, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(at).astype(np.int64)), pa.array(sums, pa.int64())],
                                             ["doc_id", "n_tokens", "ids_crc32"])

    rows = spark.read.orc(path)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # Written, since sorting reads its input twice and the tokens are many.
    counted = materialise(spark, rows.select("doc_id", "tokens").mapInArrow(
        run, f"doc_id {id_type}, n_tokens bigint, ids_crc32 bigint"), "token_index")
    return prefix_sums(counted, ["doc_id"], "n_tokens").select("doc_id", "before", "n_tokens", "ids_crc32").withColumnRenamed(
        "before", "start")
