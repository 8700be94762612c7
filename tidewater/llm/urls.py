"""URL filtering by rules, and by two character models where no rule fits."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.session import ship_package
from tidewater.sources.tables import read_table

# Rules as verdict and host plus path; the longest that fits a URL decides.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ORDER = 5
# Counts are kept by this many bits of a hash, so the size of a model does not
# grow with the number of URLs.
BITS = 20
SLOTS = 1 << BITS


def host_of(url: Column) -> Column:
    """What lies between ``://`` and the path, A-Z in lower case (else empty)."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """The whole URL with its host in lower case (null: empty)."""
    url = F.coalesce(url, F.lit(""))
    whole = F.concat(F.regexp_extract(url, r"^((?s:.*?)://)", 1), host_of(url), F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*((?s:.*))", 1))
    return F.when(url.contains("://"), whole).otherwise(url)


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest rule for a URL: one for
    its host or a parent domain whose path the URL's begins with."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _codes(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character of the URLs (as bytes, digits alike, each URL with
    an end mark): slots of the 0 to ``ORDER`` bytes before it, slots with it,
    and the URL's length."""
    texts = [u.encode() + b"\n" for u in urls]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    data[(data >= 48) & (data <= 57)] = 48
    size = np.array([len(t) for t in texts])
    place = np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)
    context, multiply = np.zeros((ORDER + 1, len(data)), np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for n in range(1, ORDER + 1):
        context[n, n:] = (context[n - 1, n:] + data[:len(data) - n] + np.uint64(n)) * multiply
        context[n] = np.where(place >= n, context[n], (context[n - 1] + np.uint64(1 << 20)) * multiply)
    slot = lambda key: (key >> np.uint64(64 - BITS)).astype(np.int64)
    return slot(context), slot((context ^ (data + np.uint64(1))) * multiply), size


def _pairs(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different pairs of slots before and with a character, as one number
    each, and how often they occur."""
    before, after, _ = _codes(urls)
    return np.unique(before << BITS | after, return_counts=True)


@dataclass
class Markov:
    """Counts of characters after contexts of every length up to ``ORDER``: by
    slot, how often a context occurs, how many different characters follow it,
    and how often a context occurs with a character."""

    totals: np.ndarray
    kinds: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, urls: list[str]) -> "Markov":
        pairs, counts = _pairs(urls)
        before = pairs >> BITS
        return cls(np.bincount(before, counts, SLOTS), np.bincount(before, minlength=SLOTS), np.bincount(pairs & SLOTS - 1, counts, SLOTS))

    def likelihood(self, before: np.ndarray, after: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Mean log-likelihood per character.  The longer the context, the more
        its counts weigh; unseen ones leave the estimate of the shorter."""
        chance = np.full(before.shape[1], 1 / 256)
        for n in range(ORDER + 1):
            totals, kinds = self.totals[before[n]].astype(float), self.kinds[before[n]]
            seen = np.minimum(self.seen[after[n]], totals)
            chance = np.where(totals > 0, (seen + kinds * chance) / np.maximum(totals + kinds, 1), chance)
        return np.add.reduceat(np.log(chance), np.cumsum(size) - size) / size


@dataclass
class UrlModel:
    accepted: Markov
    rejected: Markov
    threshold: float = 0.0

    def ratio(self, urls: list[str]) -> np.ndarray:
        """How much better the accepted URLs' model explains each URL."""
        codes = _codes(urls)
        return self.accepted.likelihood(*codes) - self.rejected.likelihood(*codes)


def _ratios(spark: SparkSession, models: list[UrlModel], address: Column, which: Column) -> Column:
    """Ratio of each URL by the model whose place in ``models`` is ``which``."""
    shared = spark.sparkContext.broadcast(models)

    def ratios(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for addresses, places in batches:
            places, found = places.to_numpy(zero_copy_only=False), np.empty(len(addresses))
            for k, model in enumerate(shared.value):
                rows = np.flatnonzero(places == k)
                for i in range(0, len(rows), 2000):
                    found[rows[i:i + 2000]] = model.ratio(addresses.take(pa.array(rows[i:i + 2000])).to_pylist())
            yield pa.array(found)

    return F.arrow_udf(ratios, "double")(address, which)


def count_pairs(labelled: DataFrame) -> DataFrame:
    """How often each pair of slots occurs in the accepted (``allow``) and in the
    rejected URLs, in each ``half`` of them (``n0`` and ``n1``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for allow in (True, False):
                for half in (0, 1):
                    kind = batch.filter(pc.and_(pc.equal(batch["allow"], allow), pc.equal(batch["half"], half)))["address"]
                    for i in range(0, len(kind), 5000):
                        pair, n = _pairs(kind.slice(i, 5000).to_pylist())
                        yield pa.RecordBatch.from_pydict({"allow": pa.array([allow] * len(n)), "half": pa.array([half] * len(n), pa.int32()), "pair": pair, "n": n})

    counts = labelled.select("address", "allow", "half").mapInArrow(count, "allow boolean, half int, pair long, n long")
    return counts.groupBy("allow", "pair").agg(*[F.sum(F.when(F.col("half") == h, F.col("n")).otherwise(0)).alias(f"n{h}") for h in (0, 1)])


def _models(pairs: DataFrame) -> list[UrlModel]:
    """Models of the first half of the URLs, of the second, and of all."""
    before = pairs.groupBy("allow", F.shiftright("pair", BITS).alias("slot")).agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.count_if(F.col("n0") > 0).alias("k0"), F.count_if(F.col("n1") > 0).alias("k1"), F.count("*").alias("k")).toArrow()
    after = pairs.groupBy("allow", F.col("pair").bitwiseAND(SLOTS - 1).alias("slot")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow()

    def columns(table: pa.Table, allow: bool) -> dict[str, np.ndarray]:
        table = table.filter(pc.equal(table["allow"], allow))
        return {c: table[c].to_numpy() for c in table.column_names if c != "allow"}

    def dense(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
        out = np.zeros(SLOTS, np.float32)
        out[slots] = values
        return out

    def markov(allow: bool, half: int | None) -> Markov:
        b, a = columns(before, allow), columns(after, allow)
        totals, kinds, seen = (b["n0"] + b["n1"], b["k"], a["n0"] + a["n1"]) if half is None else (b[f"n{half}"], b[f"k{half}"], a[f"n{half}"])
        return Markov(dense(b["slot"], totals), dense(b["slot"], kinds), dense(a["slot"], seen))

    return [UrlModel(markov(True, half), markov(False, half)) for half in (0, 1, None)]


def fit(labelled: DataFrame) -> UrlModel | None:
    """Models of the accepted and the rejected URLs, counted over all rows of
    ``address`` and ``verdict``.  The threshold is where the two kinds are told
    apart best when each half of the URLs is judged by models of the other
    half.  None if either kind is missing."""
    spark = labelled.sparkSession
    half = F.pmod(F.xxhash64("address"), F.lit(2)).cast("int")
    labelled = labelled.select("address", (F.col("verdict") == "allow").alias("allow"), half.alias("half"))
    sizes = {(r["allow"], r["half"]): r["count"] for r in labelled.groupBy("allow", "half").count().collect()}
    if len({allow for allow, _ in sizes}) < 2:
        return None
    first, second, model = _models(stored(count_pairs(labelled), "url-pairs"))
    # A few URLs say too little by halves.
    few = sum(sizes.values()) < 50 or len(sizes) < 4
    ratio = _ratios(spark, [model] if few else [second, first], F.col("address"), F.lit(0) if few else F.col("half"))
    # In steps of a thousandth the ratios are few, however many URLs there are.
    steps = labelled.select("allow", F.round(ratio * 1000).cast("long").alias("step")).groupBy("step").agg(
        F.count_if("allow").alias("allow"), F.count_if(~F.col("allow")).alias("block")).orderBy("step").toArrow()
    step, allow, block = (steps[c].to_numpy() for c in ("step", "allow", "block"))
    wrong = np.concatenate([[0], np.cumsum(allow)]) / allow.sum() + np.concatenate([np.cumsum(block[::-1])[::-1], [0]]) / block.sum()
    cuts = np.concatenate([[step[0] - 1000], (step[1:] + step[:-1]) / 2, [step[-1] + 1000]]) / 1000
    model.threshold = float(np.median(cuts[wrong == wrong.min()]))
    return model


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict on every URL of ``page_id`` and ``url``.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that decides (null if
    none fits), ``verdict`` and ``score``, the models' difference in
    log-likelihood per character less the threshold (null where a rule
    decides).  The models read whole URLs, queries and fragments too, and learn
    from those that rules accept or reject;
    without examples of both, other URLs are allowed.  A null URL, or one
    without ``://``, has empty host and path and is judged like any other."""
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    model = fit(rows.where("found is not null").select("address", "found.verdict"))
    if model is None:
        score = F.lit(0.0)
    else:
        score = _ratios(spark, [model], F.col("address"), F.lit(0)) - F.lit(model.threshold)
    rows = rows.withColumn("score", F.when(F.col("found").isNull(), score))
    verdict = F.coalesce("found.verdict", F.when(F.col("score") >= 0, "allow").otherwise("block"))
    return rows.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "score")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page of a folder."""
    return judge_urls(read_table(spark, base, "pages"))
