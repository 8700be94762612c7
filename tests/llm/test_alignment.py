"""Token alignment against a plain count over all token pairs."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]

# Made-up texts with odd spaces, marks, scripts and special token strings.
TEXTS = ["The cat sat on the mat.", "The cat sat on  the\n\n mat .", None, "", " ", "  two  spaces  ", "a▁b and more", "<|endoftext|> <s> text",
         "naïve café – “quoted” text…", "日本語のテキスト と 空白　全角", "x" * 5000 + " " + "é" * 3000, "🙂🙂 don't\tstop's", "The cat sat on the mat.",
         "line\r\nbreak   nbsp   x", "é combining \x00 zero"]


def _expected(texts):
    a_tokens, b_tokens = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_tokens.encode_special_tokens = True
    character = {v: k for k, v in alignment._byte_characters().items()}
    byte = {c: b for b, c in character.items()}
    docs = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in a_tokens.id_to_token(i))) for i in a_tokens.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, b_tokens.id_to_piece(i)) for i in b_tokens.encode(text or ""))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            docs.append(([], [], [], []))
            continue
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([len(t) for _, t in tokens]).tolist()
            spans.append([(i, s, e) for (i, _), s, e in zip(tokens, [0, *ends], ends)])
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = defaultdict(lambda: ([], []))
        for side, tokens in enumerate(spans):
            for i, _, e in tokens:
                groups[int(np.searchsorted(common, e))][side].append(i)
        b_spans = np.array(spans[1])
        links = [(i, int(k)) for i, s, e in spans[0] for k in b_spans[(b_spans[:, 1] < e) & (b_spans[:, 2] > s), 0]]
        docs.append((spans[0], spans[1], [groups[g] for g in sorted(groups)], links))
    count = Counter(pair for *_, links in docs for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for a, b, groups, links in docs:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        yield (len(a), len(b), len(groups), len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
               hashlib.sha256(written.encode()).hexdigest() if a else "")


def test_alignment_equals_all_token_pairs(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, pairs int")
    got = {r[0]: tuple(r)[1:] for r in alignment.aligned_digests_of(docs, *PATHS).collect()}
    assert [got[i] for i in range(len(TEXTS))] == list(_expected(TEXTS))


def test_rare_pairs_count_like_common_ones(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned = alignment.align_documents(docs, *PATHS).cache()
    every, few = (sorted(map(tuple, alignment.scored_links(aligned, n).collect())) for n in (10**6, 3))
    assert every == few and every


def test_no_rows_and_no_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.aligned_digests_of(empty, *PATHS).collect() == []
    rows = spark.createDataFrame([(None, "same text"), (None, "same text"), (4, None)], "doc_id long, text string")
    got = sorted(map(tuple, alignment.aligned_digests_of(rows, *PATHS).collect()), key=str)
    assert got[1] == got[2] and got[1][0] is None and got[0] == (4, 0, 0, 0, 0, 0, 0, "")


def test_merge_path_pieces_are_stitched():
    rng = np.random.default_rng(3)
    for work in (1, 3, 64):
        ends = [np.unique(np.append(rng.integers(1, 500, n), 500)) for n in (200, 3)]
        a, b = alignment.merge_path(*ends, work)
        starts = [np.concatenate([[0], e[:-1]]) for e in ends]
        want = [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1])) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
        assert list(zip(a.tolist(), b.tolist())) == want
