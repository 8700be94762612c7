"""Byte-level BPE encoding and decoding with a local rank file."""

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

# Places where the pattern always ends one match and begins another, whatever
# surrounds them: a letter or digit followed by something of another kind.
SAFE_BOUNDARY = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})")

# White space that the pattern takes as one match, too long for its lookahead,
# and the pattern that takes any text as one match.
LONG_SPACE = regex.compile(r"\s{50000,}(?!\S)|\s{50000,}(?=\s\S)")
WHOLE = r"(?s:.+)"


def read_ranks(path: str) -> bytes:
    """Content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=4)
def _token_bytes(ranks: bytes) -> pa.Array:
    """Bytes of every token, by id."""
    pairs = [(int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines())]
    table = [b""] * (max(pairs)[0] + 1)
    for rank, token in pairs:
        table[rank] = token
    return pa.array(table, pa.binary())


def safe_pieces(text: str, size: int = 100_000) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only at safe
    boundaries, so that encoding them one by one gives the ids of the whole.
    A very long run of white space is a piece of its own."""
    start = 0
    if len(text) > size:
        for run in LONG_SPACE.finditer(text):
            if run.start() > start:
                yield from safe_pieces(text[start:run.start()], size)
            yield run.group()
            start = run.end()
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if cut is None or cut.start() >= len(text):
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(text: str, ranks: bytes, pattern: str = SPLIT_PATTERN) -> list[np.ndarray]:
    """Token ids of a text, as one array per safe piece."""
    return [_encoding(ranks, WHOLE if len(p) >= 50_000 and p.isspace() else pattern).encode_to_numpy(p, disallowed_special=())
            for p in safe_pieces(text)]


def _encoded(texts: pa.Array, ranks: bytes, pattern: str) -> Iterator[pa.ListArray]:
    """Token ids of each text, slice by slice, so that no task holds those of a
    whole batch."""
    for part in text_slices(texts):
        ids = [encode_text(text.as_py() or "", ranks, pattern) for text in part]
        offsets = np.cumsum([0, *(sum(map(len, pieces)) for pieces in ids)], dtype=np.int32)
        flat = np.concatenate([np.empty(0, np.uint32), *(p for pieces in ids for p in pieces)]).view(np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _decoded(lists: pa.ListArray, tokens: pa.Array) -> Iterator[pa.Array]:
    """Raw bytes of each list of token ids, slice by slice."""
    for start in range(0, len(lists), 200):
        part = lists.slice(start, 200)
        bounds = np.cumsum([0, *part.value_lengths().fill_null(0).to_pylist()])
        found = pa.concat_arrays([tokens.take(part.flatten()), tokens[:1]])
        ends = np.frombuffer(found.buffers()[1], np.int32)[bounds]
        yield pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.tobytes()), found.buffers()[2]])


def encode_column(spark: SparkSession, text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text, without special tokens (null or empty: none)."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield from _encoded(batch, shared.value, pattern)

    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """Raw bytes of each list of token ids.  They need not be valid UTF-8: a
    list may begin or end within a character."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lists:
            yield from _decoded(batch, _token_bytes(shared.value))

    return F.arrow_udf(decode, "binary")(ids)


def checked_ids_column(spark: SparkSession, text: Column, ranks: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text (``ids``) and whether they decode to its bytes
    (``round_trip``), in one pass of one Python worker."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)

    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            at = 0
            for ids in _encoded(batch, shared.value, pattern):
                part = pc.fill_null(batch.slice(at, len(ids)), "").cast(pa.binary())
                at, same, start = at + len(ids), [], 0
                for decoded in _decoded(ids, _token_bytes(shared.value)):
                    same.append(pc.equal(decoded, part.slice(start, len(decoded))))
                    start += len(decoded)
                yield pa.StructArray.from_arrays([ids, pa.concat_arrays(same)], names=["ids", "round_trip"])

    return F.arrow_udf(encode, "ids array<int>, round_trip boolean")(text)


def tokenise(docs: DataFrame, rank_path: str) -> DataFrame:
    """The documents as training input: ``doc_id``, ``source``, ``lang``, the
    token ``ids``, their number and whether they decode to the same text.  A
    null or empty text has no ids; repeated rows give repeated rows."""
    coded = checked_ids_column(docs.sparkSession, F.col("text"), read_ranks(rank_path))
    return docs.select("doc_id", "source", "lang", coded.alias("coded")).select(
        "doc_id", "source", "lang", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"), "coded.round_trip")


def token_digests_of(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode every whole text, decode the ids again and digest both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one space) and ``decoded_sha256`` (of the decoded bytes, equal
    to the digest of the text).  A null text counts as empty: no tokens and
    the digest of nothing.  Repeated rows give repeated rows."""
    spark, ranks = docs.sparkSession, read_ranks(rank_path)
    coded = docs.select("doc_id", encode_column(spark, F.col("text"), ranks).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_column(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, base: str, rank_path: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of the documents of a folder."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests_of(read_table(spark, base, "documents"), path)
