"""Corpus operators on documents, against plain versions of what they compute.
All texts are made up."""

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.llm import bpe, exact, langid, mixing, pii, repeats, simhash
from tidewater.llm.common import components

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_tokens_equal_the_library_and_decode_back(odd_docs):
    ranks = bpe.read_ranks(RANKS)
    whole = bpe._encoding(ranks, bpe.SPLIT_PATTERN)
    texts = [r["text"] or "" for r in odd_docs.collect()]
    got = sorted((r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in bpe.token_digests_of(odd_docs, RANKS).collect())
    ids = [whole.encode_ordinary(t) for t in texts]
    assert got == sorted((len(i), sha(" ".join(map(str, i)).encode()), sha(t.encode())) for i, t in zip(ids, texts))


@pytest.mark.parametrize("text", ["ab 12's!" * 30, "a" + " " * 60_000 + "\n b", " " * 70_000, "a1" * 60_000, "'s'S  é́x"])
def test_pieces_do_not_change_the_tokens(text):
    ranks = bpe.read_ranks(RANKS)
    whole = bpe._encoding(ranks, bpe.SPLIT_PATTERN).encode_ordinary(text)
    assert np.concatenate(bpe.encode_text(text, ranks)).tolist() == whole
    coder = bpe._encoding(ranks, bpe.SPLIT_PATTERN)
    if len(text) < 1000:
        assert [i for p in bpe.safe_pieces(text, 5) for i in coder.encode_ordinary(p)] == whole


def test_exact_copies(odd_docs):
    rows = [(r["doc_id"], re.sub(r"[ \t-\r]+", " ", r["text"] or "")) for r in odd_docs.collect()]
    want = []
    for i, text in rows:
        same = [j for j, t in rows if t == text]
        keep = min((j for j in same if j is not None), default=None)
        want.append((i, keep, len(same), i == keep, sha(text.encode())))
    got = [tuple(r) for r in exact.exact_copies_of(odd_docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    left = exact.drop_exact_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len({t for _, t in rows})


def test_one_text_over_all_tasks_is_one_group(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("same words").alias("text"))
    got = exact.exact_copies_of(docs).agg(F.min("keep_id"), F.max("keep_id"), F.min("group_size"), F.count_if("kept")).first()
    assert tuple(got) == (0, 0, 500, 1)
    assert exact.drop_exact_copies(docs).collect()[0]["doc_id"] == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = [f"W{i % 37}" for i in range(700)]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).lower().encode(), 42) for i in range(697)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 697)
    assert simhash.fingerprint(" \n".join(words)) == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \t") == 0
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest(b"one two", 42)


def test_near_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40)
    fps = [int(b) for b in base] + [int(b) ^ sum(1 << int(k) for k in rng.choice(62, n, False)) for b in base for n in (2, 4, 5)]
    got = simhash.near_groups(spark.createDataFrame(list(enumerate(fps)), "id long, fp long"))
    label = list(range(len(fps)))
    for _ in fps:
        label = [min(label[j] for j in range(len(fps)) if (fps[i] ^ fps[j]).bit_count() <= 4) for i in range(len(fps))]
    assert {r["id"]: r["component"] for r in got.collect()} == dict(enumerate(label))


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 140)}


def test_languages_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    got = langid.languages_of(docs).where("held_out").join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert got > 0.98


@pytest.mark.parametrize("unlabelled", ["de", "fr"])
def test_texts_in_another_language_are_rejected(spark, unlabelled):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where(F.length("text") > 300)
    model = langid.fit(docs.where(langid.learning_rows(docs) & (F.col("lang") != unlabelled)))
    rejected = langid.predict_column(spark, docs["text"], model)["rejected"].cast("int")
    got = dict(docs.where(langid.held_out(docs)).groupBy((F.col("lang") == unlabelled).alias("other")).agg(F.avg(rejected)).collect())
    assert got[True] > 0.95 and got[False] < 0.02


def test_texts_without_letters_are_unknown(odd_docs):
    got = {r["doc_id"]: r for r in langid.languages_of(odd_docs).collect()}
    assert all(got[i]["lang_pred"] == "und" and got[i]["rejected"] and got[i]["score"] == 0 for i in (7, 8, 9, 10))
    assert got[3]["lang_pred"] in {"en", "fr", "de"}


def test_targets_share_again_what_exceeds_the_limit(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, "d": 890, None: 0}
    got = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weight, target, open_ = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), {}, set(sizes)
    while True:
        rest = 2000 - sum(target.values())
        over = {s for s in open_ if rest * weight[s] / sum(weight[o] for o in open_) > 3 * sizes[s]}
        if not over:
            break
        target |= {s: 3 * sizes[s] for s in over}
        open_ -= over
    target |= {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
    assert got == pytest.approx(target)


def test_mix_meets_its_targets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").otherwise("small").alias("source"),
                                    F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 50).cast("int")), " ").alias("text"))
    got = mixing.mixed_sizes_of(docs)
    sums = got.groupBy("source_size").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r["taken"] - r["target"]) <= 50 for r in sums)
    assert got.where("taken > 3 * size").isEmpty() and sorted(got.collect()) == sorted(mixing.mixed_sizes_of(docs).collect())
    assert mixing.mix_documents(docs).columns == docs.columns


def covered(texts, length=50):
    first = {}
    for i, t in texts:
        for p in range(len(t) - length + 1):
            first[t[p:p + length]] = min(i, first.get(t[p:p + length], i))
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - length + 1):
            if first[t[p:p + length]] < i:
                gone[p:p + length] = True
        yield i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~gone[:-1]])


def test_repeated_passages_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    parts = [bytes(rng.integers(97, 100, n).astype(np.uint8)) for n in (49, 50, 51, 80, 200)] + [b"a" * 300, b"ab" * 90]
    texts = [(int(i), b" ".join(parts[k] for k in rng.integers(0, len(parts), rng.integers(1, 5)))) for i in rng.integers(0, 30, 40)]
    docs = spark.createDataFrame([(i, t.decode()) for i, t in texts] + [(99, None), (98, "short")], "doc_id long, text string")
    got = [(*r[:4], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted([*covered(texts), (99, 0, 0, 0, b""), (98, 5, 0, 0, b"short")])


def test_texts_without_id_keep_their_own_spans(spark):
    passage = "a passage that many of these made-up texts have in common, word by word"
    texts = [(None, f"{i} " + (passage if i % 2 else sha(str(i).encode()))) for i in range(3000)]
    docs = spark.createDataFrame([(1, passage), *texts], "doc_id long, text string")
    got = repeats.remove_repeats(docs).where("doc_id is null").groupBy("n_removed").count().collect()
    assert {r["n_removed"]: r["count"] for r in got} == {0: 1500, len(passage): 1500}


def test_short_names_get_surrogates_of_their_own(spark):
    # Invented surnames, more than there are surrogates of two letters.
    names = [a + b for a in "BDFGKLMNPRSTVZ" for b in "aeiouy"] + ["LI"]
    docs = spark.createDataFrame([(i, f"Mr. {n}") for i, n in enumerate(names)], "doc_id long, text string")
    got = [r["text"].removeprefix("Mr. ") for r in pii.replace_entities(docs).orderBy("doc_id").collect()]
    assert len({g.lower() for g in got}) == len({n.lower() for n in names}) and not {g.lower() for g in got} & {n.lower() for n in names}
    assert got[-1].isupper() and all(g.istitle() for g in got[:-1])


# Invented people, numbers and keys: what must go, and the text around it.
PRIVATE = [("John Smith", "Ask {} about it."), ("Ann Lee", "Dr. {} will see you."), ("Curie", "Mme {} est arrivée."), ("O'Brien", "It was Mr. {}'s idea."),
           ("Иван Петров", "Это {}."), ("020 7946 0958", "Call {} today."), ("0171/2345678", "Tel. {}."), ("+44 20 7946 0958", "Call {}."),
           ("sk-" + "aB3" * 12, "key {} leaked"), ("ab12" * 10, 'token = "{}"'), ("2001:db8:0:1::8a2e", "from {} port 22"), ("fe80::1", "via {}"),
           ("10.1.2.3", "server 10.1.2.3 is down"), ("Wolfeschlegelsteinhausenbergerdorff", "Frau {} kam."), ("ann@corp.example", "Mail {}!")]
HARMLESS = ["commit " + "ab12" * 10, "sha256: " + "0f" * 32, "see /commit/" + "ab12" * 10, "version 10.1.2.3", "v4.18.0.1 is out", "std::vector and ab::cd",
            "It was 12:30:45 on 2020-01-02.", "The John went away.", "In Paris Texas is far.", "0.12345678901 of 1000000000", "Order 0001-01-01 00:00", "The Dr. is in."]


def test_personal_data_is_found_and_its_likes_are_left(spark):
    texts = [text.format(value) for value, text in PRIVATE] + HARMLESS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r["text"] for r in pii.replace_entities(docs).orderBy("doc_id").collect()]
    missed = [value for (value, _), text in zip(PRIVATE, got) if value in text or any(part in text for part in value.split() if part.isalpha())]
    wrong = [old for old, new in zip(HARMLESS, got[len(PRIVATE):]) if old != new]
    assert (missed, wrong) == ([], [])


def test_given_name_is_one_person_with_and_without_title(spark):
    docs = spark.createDataFrame([(1, "Dr. Ann Lee, Ann Lee and Mrs. Ann Lee; Lee's, Ms. Lee's")], "doc_id long, text string")
    text = pii.replace_entities(docs).first()["text"]
    first, last = re.match(r"Dr\. (\w+) (\w+),", text).groups()
    assert text == f"Dr. {first} {last}, {first} {last} and Mrs. {first} {last}; Lee's, Ms. {last}'s" and (first, last) != ("Ann", "Lee")


def test_surrogates_are_consistent_and_distinct(spark):
    # Invented people and numbers; the card number is a published test number.
    texts = [(1, "Mail ann.lee@corp.example or Mr. John Smith, card 4111 1111 1111 1111, from 10.1.2.3."),
             (2, "Mr. Smith wrote to ANN.LEE@corp.example; card 4111111111111111; order 1234567812345678."), (3, "Nothing here."), (4, None)]
    got = {r["doc_id"]: r for r in pii.replace_entities(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    one, two = got[1]["text"], got[2]["text"]
    assert not re.search("ann.lee|Smith|4111 1111|10.1.2.3", one + two, re.I)
    mail = r"[\w.]+@\w+\.example"
    assert re.search(mail, one)[0] == re.search(mail, two)[0].lower()
    assert re.search(r"Mr\. \w+ (\w+)", one)[1] == re.search(r"Mr\. (\w+)", two)[1]
    assert re.search(r"card ([\d ]+)", one)[1].replace(" ", "") == re.search(r"card (\d+)", two)[1]
    assert "order 1234567812345678." in two and got[3]["text"] == "Nothing here." and got[4]["text"] is None


@pytest.mark.parametrize("job", [
    lambda d: bpe.token_digests_of(d, RANKS), lambda d: bpe.tokenise(d, RANKS), exact.exact_copies_of, exact.drop_exact_copies, simhash.near_copies_of, simhash.drop_near_copies,
    langid.languages_of, langid.drop_unknown_languages, mixing.mixed_sizes_of, mixing.mix_documents, repeats.remove_repeats, pii.replace_entities])
def test_empty_and_odd_tables(odd_docs, no_docs, job):
    assert job(no_docs).count() == 0
    assert job(odd_docs).count() > 0
