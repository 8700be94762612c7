"""Language identification with averaged subword embeddings and a linear
softmax, trained by stochastic gradient descent."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import text_slices
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
GRAMS = (2, 3, 4)

# What each byte counts as: letters (all bytes beyond ASCII among them) stay,
# anything else parts words.
LETTER = np.zeros(256, bool)
LETTER[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


@dataclass
class LanguageModel:
    """``table`` has the logits of every subword bucket: the embedding times
    the output weights, which is all that an average needs afterwards.  Of the
    texts of 2^k words and more, up to twice as many, those that score less
    than ``reject_below[k]`` are rejected; the last value holds for longer ones."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: tuple[float, ...] = (0.0,)

    def of_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Sums of logits, and in the last column numbers of subwords, of all
        words of the texts in a row, and how many words each text has."""
        words, sizes = _words(texts)
        coded = words.dictionary_encode()
        logits = sum(np.column_stack([_sums(self.table[grams], each), each]) for grams, each in _subwords(coded.dictionary))
        return logits[coded.indices.to_numpy()] if len(words) else np.zeros((0, len(self.languages) + 1)), sizes

    def chances(self, total: np.ndarray) -> np.ndarray:
        """Chance of each language from such sums over the words of a text."""
        return softmax((total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias) / self.temperature)

    def rejected(self, score: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        length = np.frexp(np.maximum(sizes, 1))[1] - 1
        return score < np.array(self.reject_below)[np.minimum(length, len(self.reject_below) - 1)]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lower-case words of the texts in a row, and how many each text has."""
    lower = [(t or "").lower().encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"\n".join(lower), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in lower])
    letter = LETTER[data]
    edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])])
    return words, np.diff(np.searchsorted(first, ends), prepend=0)


def _subwords(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the hashed byte n-grams of the words with a mark at either
    end, word by word, and how many each word has."""
    size = pc.binary_length(words).to_numpy().astype(np.int64) + 2
    start = np.cumsum(size) - size
    data = np.full(int(size.sum()), ord("_"), np.uint32)
    inner = np.ones(len(data), bool)
    inner[start] = inner[start + size - 1] = False
    data[inner] = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    left = np.repeat((start + size).astype(np.int32), size) - np.arange(len(data), dtype=np.int32)
    code = data
    for n in range(2, max(GRAMS) + 1):
        code = code[:-1] * np.uint32(0x01000193) + data[n - 1:] + np.uint32(n)
        if n in GRAMS:
            found = code[left[: len(code)] >= n] * np.uint32(0x9E3779B1)
            yield (found >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), np.maximum(size - n + 1, 0)


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of rows; an empty run gives zero."""
    out = np.zeros((len(sizes), values.shape[1]), values.dtype)
    full = sizes > 0
    if full.any():
        out[full] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[full], axis=0)
    return out


def _examples(texts: pa.Array, windows: int, words_each: int) -> Iterator[tuple[int, np.ndarray]]:
    """Subwords of evenly spread runs of words of each text."""
    for at, text in enumerate(texts):
        words, _ = _words(pa.array([text.as_py()], pa.string()))
        for start in sorted({int(s) for s in np.linspace(0, max(0, len(words) - words_each), windows)}) if len(words) else ():
            yield at, np.concatenate([grams for grams, _ in _subwords(words[start:start + words_each])])


def fit(df: DataFrame, text_col: str = "text", label_col: str = "lang", *, rows_per_language: int = 500,
        windows: int = 8, words_each: int = 25, dimension: int = 16, epochs: int = 4, rate: float = 0.5,
        lost: float = 0.005, checked_per_language: int = 2000, seed: int = 1) -> LanguageModel:
    """Train on a bounded sample of the labelled rows.

    At most about ``rows_per_language`` rows of each language are drawn by a
    hash of their text, and ``windows`` runs of ``words_each`` words of each
    row.  A fifth of the rows sets the temperature of the scores.  Up to about
    ``checked_per_language`` rows that were not learnt from set the scores below
    which texts of each length are rejected, so that about the share ``lost`` of
    texts in a known language is.  Without labelled rows the model knows no
    language and calls every text unknown."""
    ship_package(df.sparkSession)
    rows = df.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).where(
        F.col("label").isNotNull() & has_letter(F.col("text")))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / n))])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sample = rows.withColumn("place", place).where(F.col("place") < share[F.col("label")] * float(1 << 30))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_examples(batch.column("text"), windows, words_each))
            at = pa.array([a for a, _ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").take(at), batch.column("place").take(at), pa.array([g for _, g in found], pa.list_(pa.int32()))],
                names=["label", "place", "grams"])

    data = sample.mapInArrow(features, "label string, place long, grams array<int>").toArrow()
    data = data.sort_by([("place", "ascending"), ("label", "ascending")]).combine_chunks()
    grams = data["grams"].combine_chunks()
    count = grams.value_lengths().to_numpy().astype(np.int64)
    flat, start = grams.flatten().to_numpy(), np.cumsum(count) - count
    label = np.searchsorted(languages, np.array(data["label"].to_pylist(), dtype=str))
    held = data["place"].to_numpy() % 5 == 0 if len(data) >= 50 else np.zeros(len(data), bool)

    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, dimension)).astype(np.float32)
    weight, bias = np.zeros((dimension, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    train, steps = np.flatnonzero(~held), 0
    for _ in range(epochs):
        for rows_now in np.array_split(rng.permutation(train), max(1, len(train) // 32)):
            pace = rate * (1 - steps / (epochs * max(1, len(train) // 32)))
            steps += 1
            n = count[rows_now]
            ids = flat[np.repeat(start[rows_now] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
            mean = (np.add.reduceat(embed[ids], np.cumsum(n) - n, axis=0) / n[:, None]).astype(np.float32)
            error = softmax(mean @ weight + bias)
            error[np.arange(len(rows_now)), label[rows_now]] -= 1
            back = (error @ weight.T) / n[:, None]
            weight -= pace * mean.T @ error / len(rows_now)
            bias -= pace * error.mean(0)
            used, place_of = np.unique(ids, return_inverse=True)
            owner = np.repeat(np.arange(len(n)), n)
            order = np.argsort(place_of, kind="stable")
            embed[used] -= pace * np.add.reduceat(back[owner[order]], np.searchsorted(place_of[order], np.arange(len(used))), axis=0)
    model = LanguageModel(languages, embed @ weight, bias)
    check = np.flatnonzero(held if held.any() else ~held)
    logits = np.array([model.table[flat[s:s + n]].mean(0) for s, n in zip(start[check], count[check])]) + model.bias
    right = np.arange(len(check)), label[check]
    loss = {t: -np.log(softmax(logits / t)[right] + 1e-12).mean() for t in (0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0)}
    model.temperature = min(loss, key=loss.get)
    few = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 5 * checked_per_language / n))])
    unseen = rows.withColumn("place", place).where((F.col("place") % 5 == 0) & (F.col("place") < few[F.col("label")] * float(1 << 30)))
    model.reject_below = _least_scores(unseen if held.any() else sample, model, lost)
    return model


def _least_scores(texts: DataFrame, model: LanguageModel, lost: float, runs: int = 8) -> tuple[float, ...]:
    """For texts of 1, 2, 4 ... words the score that all but the share ``lost``
    reach.  A text counts as a whole at its own length, and with some runs of
    its words at shorter ones.  Ends at the length that too few texts have."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                logits, sizes = model.of_words(part)
                before = np.vstack([np.zeros(logits.shape[1]), np.cumsum(logits, axis=0, dtype=np.float64)])
                first = np.cumsum(sizes) - sizes
                for length in range(int(sizes.max()).bit_length()):
                    whole = np.flatnonzero(sizes >> length == 1)
                    longer = np.flatnonzero(sizes >> length > 1)
                    at = np.unique(np.concatenate([first[longer] + (sizes[longer] - (1 << length)) * i // (runs - 1) for i in range(runs)]))
                    start, stop = np.concatenate([first[whole], at]), np.concatenate([first[whole] + sizes[whole], at + (1 << length)])
                    best = model.chances(before[stop] - before[start]).max(1)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), length, np.int32)), pa.array(best), pa.array(np.isin(start, first))], names=["length", "score", "begins"])

    found = texts.select("text").mapInArrow(score, "length int, score double, begins boolean").toArrow()
    length, scores, begins = (found[n].to_numpy() for n in ("length", "score", "begins"))
    enough, least = min(0.5 / lost, max(20, begins[length == 0].sum() / 2)), []
    while begins[length == len(least)].sum() >= enough:
        least.append(float(np.quantile(scores[length == len(least)], lost)))
    return tuple(least) or (0.0,)


def softmax(logits: np.ndarray) -> np.ndarray:
    power = np.exp(logits - logits.max(1, keepdims=True))
    return power / power.sum(1, keepdims=True)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_column(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` (0 to 1) and ``rejected`` for each
    whole text.  Text without any letter is unknown, scores 0 and is rejected."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in texts:
            best, score, rejected = [np.empty(0, np.int64)], [np.empty(0)], [np.empty(0, bool)]
            for part in text_slices(batch):
                logits, sizes = model.of_words(part)
                chance = model.chances(_sums(logits, sizes))
                best.append(chance.argmax(1))
                score.append(chance.max(1))
                rejected.append(model.rejected(score[-1], sizes))
            names = pa.array(model.languages).take(pa.array(np.concatenate(best)))
            yield pa.StructArray.from_arrays([names, pa.array(np.concatenate(score)), pa.array(np.concatenate(rejected))], names=["language", "score", "rejected"])

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return unknown
    found = F.arrow_udf(predict, "struct<language: string, score: double, rejected: boolean>")(text)
    return F.when(has_letter(text), found).otherwise(unknown)


def learning_rows(docs: DataFrame) -> Column:
    """The two thirds of the documents, by a checksum of the id, to learn from."""
    return ~held_out(docs)


def held_out(docs: DataFrame) -> Column:
    return F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 3 == 1, F.lit(False))


def languages_of(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, by a model of the labelled ones.

    Returns ``doc_id``, ``held_out`` (whether the row was kept from training),
    ``lang_pred``, ``score`` and ``rejected`` (too uncertain to be in a known
    language).  Null, empty and letterless texts are ``und``."""
    model = fit(docs.where(learning_rows(docs)))
    found = docs.select("doc_id", held_out(docs).alias("held_out"), predict_column(docs.sparkSession, docs["text"], model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.language").alias("lang_pred"), "p.score", "p.rejected")


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in one of its labelled languages."""
    model = fit(docs.where(learning_rows(docs)))
    return docs.where(~predict_column(docs.sparkSession, docs["text"], model)["rejected"])


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document of a folder."""
    return languages_of(read_table(spark, base, "documents"))
