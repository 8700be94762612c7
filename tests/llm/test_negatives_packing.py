"""Hard negatives against all pairs, packed sequences against whole texts."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import negatives, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def _all_pairs(rows, anchors, positives, count):
    usable = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
              if None not in (i, label, v) and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for a, label, v in {r[0]: r for r in sorted(usable, reverse=True) if r[0] in anchors}.values():
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, other, w in usable if i != a and len(w) == len(v))
        for score, p, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and 30 * -score <= 100 * -s[0] <= 90 * -score][:count]
            out += [(a, p, rank, n, -score, -s) for rank, (s, n, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "PACK_ROWS", 50)
    monkeypatch.setattr(negatives, "PACK_ANCHORS", 4)
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), (rng.normal(size=6) + 0.7).round(1).tolist()) for i in range(300)]
    rows += [(i, i % 3, [1.0] * 6) for i in range(300, 400)]  # many equal scores
    rows += [(10, 1, [0.5] * 6), (301, 1, [1.0] * 6), (None, 1, [1.0] * 6), (500, None, [1.0] * 6), (510, 1, None), (520, 1, []),
             (530, 1, [1.0] * 5 + [None]), (540, 1, [float("nan")] * 6), (550, 2, [1.0, 2.0]), (560, 1, [2.0, 1.0]), (570, 2, [-1.0] * 6),
             (580, 0, [3e38] * 6), (590, 0, [3e38] * 5 + [1e38])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, id string").repartition(3)
    got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=3)
    got = sorted(tuple(r) for r in got.collect() if r[0] < 580)
    want = _all_pairs(rows, set(range(0, 580, 10)), 4, 3)
    assert [r for r in got if r[4] < 10**30] == [r for r in want if r[4] < 10**15] and len(got) > 300


def test_no_vectors(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).collect() == []


def test_balanced_windows():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 1000, 400).tolist()
    windows = packing.balanced_windows(sizes, 16)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400)) and max(sums) - min(sums) <= 2
    assert packing.balanced_windows([5, 5], 4).count([]) == 2 and packing.balanced_windows([], 2) == [[], []]


@pytest.mark.parametrize("group_tokens", [200, 1 << 20])
def test_packed_sequences_hold_every_token_once(spark, odd_docs, group_tokens):
    made_up = [(100 + i, "Some words, more words. " * (i % 7) + "É x́ don't\t1234 " * (i % 3)) for i in range(200)]
    docs = odd_docs.select("doc_id", "text", "mix").unionByName(spark.createDataFrame(made_up, "doc_id long, text string"), allowMissingColumns=True)
    docs = docs.repartition(3).cache()
    rows = packing.pack_documents(docs, TOKENIZER, capacity=64, group_tokens=group_tokens).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted(([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in docs.collect()))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    # Copies of one document give the same pieces at other places, so they are put together one by one.
    got = []
    for (_, total), parts in pieces.items():
        parts.sort()
        while parts:
            ids = []
            while len(ids) < total:
                ids += parts.pop(next(i for i, p in enumerate(parts) if p[0] == len(ids)))[1]
            got.append(ids)
    assert sorted(got) == want
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([length for _, length in parts]).tolist()
        assert [offset for offset, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1].bit_count() == 1
    assert sum(sum(x[1] for x in parts) < 64 for parts in sequences.values()) <= 3 * 6


def test_piece_checksums_and_no_documents(spark, no_docs):
    assert packing.packed_pieces_of(no_docs, TOKENIZER).collect() == []
    row = packing.packed_pieces_of(spark.createDataFrame([(7, None)], "doc_id long, text string"), TOKENIZER).first()
    assert tuple(row)[:5] == (7, 0, 1, zlib.crc32(b"\2\0\0\0"), 1) and row.offset == 0
