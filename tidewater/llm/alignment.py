"""Which tokens of two tokenizers cover the same bytes, and how often."""

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.chunks import ChunkEncoder, distinct_chunks, take_lists, word_encoder
from tidewater.llm.common import stored, text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Steps of a merge that one piece takes.
WORK = 64
# At most so many pairs of token ids are sent to all tasks.
COMMON_PAIRS = 200_000
# A function that encodes chunks, and the bytes of each of its ids.
Encoder = tuple[Callable[[pa.Array], pa.ListArray], pa.Array]
ALIGNED = ("row long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<struct<pair: bigint, times: int>>")


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones themselves, the others in order from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def byte_level_tokens(definition: str) -> Encoder:
    """Encoder of a byte-level tokenizer and the bytes of each of its ids."""
    byte, vocabulary = _byte_characters(), Tokenizer.from_str(definition).get_vocab(with_added_tokens=False)
    space = next(c for c, b in byte.items() if b == 0x20)
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else b""
    encode = word_encoder(definition, lambda chunk: chunk.replace(" ", space))

    def encode_parts(chunks: pa.Array) -> pa.ListArray:
        parts, codes, bounds = distinct_chunks(chunks, after_letters=True)
        ids, ends = take_lists(encode(parts), codes, bounds)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)

    return encode_parts, pa.array(table, pa.binary())


@functools.lru_cache(maxsize=2)
def piece_tokens(model: bytes) -> Encoder:
    """Encoder of a sentence-piece model and the bytes of each of its ids.

    The model puts a space before every text, and no piece has one after
    another character.  A chunk is therefore encoded behind a letter, whose
    own token is dropped."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    table = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in ((i, pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))]
    return ChunkEncoder(lambda texts: [ids[1:] for ids in pieces.encode(["a" + t for t in texts], num_threads=1)]), pa.array(table, pa.binary())


def merge_path(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """Overlaps of two divisions of the same bytes, given by their rising ends.

    Merging the ends takes ``len(a) + len(b)`` steps, and each step is a
    diagonal of the grid of a and b.  Binary searches on every ``work``-th
    diagonal find where the merge crosses it, so the pieces between them are
    independent and equally long however uneven the texts are; all are walked
    at once.  Returns the overlapping places in a and b, in order."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, work)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)])
        low, high = np.where(first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    # An end that no other reaches stops both sides; a[i - 1] is before[i].
    before = np.concatenate([[0], a])
    a, b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    left, right, linked = (np.zeros((work, len(diagonal)), kind) for kind in (np.int64, np.int64, bool))
    for step in range(work):
        left[step], right[step] = i, j
        # Ends of a go first, so b[j] may end where a[i] only begins.
        linked[step] = (before[i] < b[j]) & (i < len(a) - 1) & (j < len(b) - 1)
        from_a = a[i] <= b[j]
        i, j = np.minimum(i + from_a, len(a) - 1), np.minimum(j + ~from_a, len(b) - 1)
    linked = linked.T.ravel()
    return left.T.ravel()[linked], right.T.ravel()[linked]


def _joined(values: pa.Array, offsets: np.ndarray, mark: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), mark)


def aligned_chunks(chunks: pa.Array, a: Encoder, b: Encoder) -> tuple[np.ndarray, pa.Array, pa.ListArray]:
    """Align the tokens of each chunk.

    Returns four counts per chunk (tokens of a and b, groups, links; the first
    is -1 where the joined tokens are not the chunk), the groups as text and
    the links as numbers ``a << 32 | b``."""
    lists, same = [], np.ones(len(chunks), bool)
    for encode, table in (a, b):
        ids = encode(chunks)
        tokens = pa.ListArray.from_arrays(ids.offsets, table.take(ids.values))
        same &= pc.equal(pc.binary_join(tokens, b""), chunks.cast(pa.binary())).to_numpy(zero_copy_only=False)
        lists.append(ids)
    good = pa.array(np.flatnonzero(same))
    ids, starts, ends = [], [], []
    for found, (_, table) in zip(lists, (a, b)):
        found = found.take(good)
        ids.append(found.flatten().to_numpy())
        starts.append(np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())]))
        ends.append(np.cumsum(pc.binary_length(table).to_numpy()[ids[-1]], dtype=np.int64))
    left, right = merge_path(*ends) if len(good) else (np.empty(0, np.int64),) * 2
    before = [np.concatenate([[0], e]) for e in ends]
    # A group begins where a token of a and one of b begin at the same byte.
    heads = np.flatnonzero(before[0][left] == before[1][right])
    group_starts = [np.append(side[heads], len(found)) for side, found in zip((left, right), ids)]
    texts = [_joined(pa.array(found).cast(pa.string()), at, ",") for found, at in zip(ids, group_starts)]
    groups = pc.binary_join_element_wise(*texts, "|")
    # All tokens of a chunk end in it, so its groups and links do too.
    chunk_groups = np.searchsorted(group_starts[0][:-1], starts[0])
    chunk_links = np.searchsorted(left, starts[0])
    counts = np.zeros((len(chunks), 4), np.int64)
    counts[~same, 0] = -1
    counts[same] = np.column_stack([np.diff(x) for x in (*starts, chunk_groups, chunk_links)])
    place = np.cumsum(same) - same
    links = pa.ListArray.from_arrays(pa.array(chunk_links, pa.int32()), pa.array(ids[0][left].astype(np.int64) << 32 | ids[1][right]))
    at = pa.array(place, mask=~same)
    return counts, _joined(groups, chunk_groups, ";").take(at), links.take(at)


def _aligned_texts(texts: pa.Array, a: Encoder, b: Encoder) -> list[pa.Array]:
    """Counts, groups and distinct links of each text (null or empty: none)."""
    chunks, codes, bounds = distinct_chunks(texts)
    counts, groups, links = aligned_chunks(chunks, a, b)
    total = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts[codes], axis=0)])
    differs = np.concatenate([[0], np.cumsum(counts[codes, 0] < 0)])
    whole = (np.diff(differs[bounds]) == 0)
    sums = np.where(whole[:, None], np.diff(total[bounds], axis=0), 0)
    written = _joined(groups.take(pa.array(codes)), bounds, ";")
    written = pc.if_else(pa.array(whole), pc.fill_null(written, ""), "")
    # Number the distinct links of the slice, so that a text and a link fit one number.
    names, local = np.unique(links.flatten().to_numpy(), return_inverse=True)
    links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(pc.fill_null(links.value_lengths(), 0))]), pa.int32()), pa.array(local))
    found, ends = take_lists(links, codes, bounds)
    sizes = np.diff(ends)
    key = np.repeat(np.arange(len(texts)), sizes) * max(1, len(names)) + found.to_numpy()
    key = np.sort(key[np.repeat(whole, sizes)])
    heads = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.diff(np.append(heads, len(key))).astype(np.int32)
    text, link = np.divmod(key[heads], max(1, len(names)))
    pairs = pa.StructArray.from_arrays([pa.array(names[link]), pa.array(times)], names=["pair", "times"])
    pairs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pairs)
    return [*(pa.array(c) for c in sums.T), written, pairs]


def align_documents(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens that two tokenizers give each text.

    Both see the text behind a space.  Tokens of a and b overlap where they
    share a byte, and places where both end cut them into groups.  Returns
    ``doc_id``, ``row`` (a number of its own for each row), ``n_a`` and
    ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlaps), ``groups`` (like
    ``a1,a2|b1;a3|b2``) and ``pairs``, the distinct overlapping id pairs
    (``a << 32 | b``) and how often each occurs.

    A text that is null or empty, or that one of the tokenizers does not
    return byte for byte, has no tokens: zeros, an empty text and no pairs.
    Repeated rows give repeated rows."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        shared = spark.sparkContext.broadcast((f.read(), g.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = byte_level_tokens(shared.value[0]), piece_tokens(shared.value[1])
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column("text"), 4_000_000):
                columns = [batch.column("doc_id").slice(at, len(texts)), pa.array(np.arange(row, row + len(texts))), *_aligned_texts(texts, a, b)]
                at, row = at + len(texts), row + len(texts)
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])

    text = F.when(F.col("text") != "", F.concat(F.lit(" "), "text"))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(align, "doc_id long, " + ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each ``pair`` occurs (``docs``), and whether that is
    the highest count of its token of a (``best``)."""
    counts = stored(aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")), "pair-counts")
    token = F.shiftright("pair", 32)
    most = counts.groupBy(token.alias("a")).agg(F.max("docs").alias("most"))
    return counts.join(most, token == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def scored_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Per ``row``: ``n_best`` (links whose pair is the most frequent one of
    its token of a) and ``count_sum`` (pair counts summed over all links).

    Few pairs make up most links.  Those in over 1 / ``common_pairs`` of all
    entries, at most ``common_pairs`` by that, are sent to all tasks; only
    entries of the other, rare pairs are shuffled."""
    counts = stored(pair_counts(aligned), "pair-scores")
    entries = counts.agg(F.sum("docs")).first()[0] or 0
    common = F.col("docs") * common_pairs > entries
    links = aligned.select("row", F.inline("pairs"))
    sent, rare = F.broadcast(counts.where(common)), counts.where(~common)
    scored = links.join(sent, "pair").unionByName(
        links.join(F.broadcast(counts.where(common).select("pair")), "pair", "left_anti").join(rare, "pair"))
    return scored.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("times") * F.col("docs")).alias("count_sum"))


def aligned_digests_of(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Token alignment of each document in numbers, with a digest of its groups."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(align_documents(docs, byte_path, piece_path).withColumn("groups_sha256", digest).drop("groups"), "aligned")
    scores = scored_links(aligned).withColumnRenamed("row", "scored")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return aligned.drop("pairs").join(scores, F.col("row") == F.col("scored"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def aligned_digests(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Align two public tokenizers, found in ``folder``, over the documents of
    a folder."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return aligned_digests_of(read_table(spark, base, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
