"""Personal data and secrets replaced by surrogates of the same kind."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.sources.tables import read_table

# Common given names that are neither ordinary words nor places: with a surname
# after them they are people even without a title.
MEN = ("James John Robert Michael David William Richard Joseph Thomas Christopher Daniel Matthew Anthony Steven Andrew "
       "Paul Joshua Kenneth Kevin Brian Timothy Edward Jeffrey Jacob Nicholas Eric Jonathan Stephen Benjamin Samuel "
       "Gregory Alexander Patrick Peter Hans Jürgen Stefan Wolfgang Klaus Pierre Jacques Philippe Carlos José Miguel Juan "
       "Иван Сергей Дмитрий Алексей").split()
WOMEN = ("Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Sandra Ashley Emily Kimberly "
         "Margaret Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Laura Cynthia Amy Kathleen Angela Anna Ann "
         "Emma Nicole Helen Katherine Maria Ursula Monika Sabine Claudia Marie Sophie Isabelle Carmen Ana Lucía "
         "Ольга Наталья Татьяна Елена").split()
MAN, WOMAN, DOCTOR = "Mr|Herr|Señor|Monsieur", "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Mlle", "Dr|Prof|Professor"

# "O'Brien" and "Smith-Jones" are one part, the "'s" of "Smith's" is not in it.
PART = r"\p{Lu}(?:\p{L}|['’]\p{Lu}|-\p{L})++"


def _person(titles: str, given: list[str] | None = None) -> str:
    """A title with one or two names, or a known given name with a surname."""
    titled = rf"(?:{titles})\.? {PART}(?: {PART})?"
    known = rf"|(?:{'|'.join(given)}) {PART}" if given else ""
    return rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:{titled}{known})"


# What counts as personal data or a secret.  Order matters: the first that
# fits at a place is taken.  Hex digits named as a commit or checksum are no
# secret, and four numbers named as a version no address.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})*\.\p{L}{2,24}",
    "secret": r"\b(?=[0-9a-fA-F]{32})(?<!(?i:commit|revision|rev|sha|sha1|sha256|md5|hash|checksum|digest)[ :=#/\"'`(]{1,3})[0-9a-fA-F]{32,64}\b"
              r"|\bAKIA[0-9A-Z]{16}\b|\bgh[pousr]_[0-9A-Za-z]{36}\b|\bsk-[0-9A-Za-z_-]{20,}+",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?=\d{1,3}\.\d)(?<!\b(?i:version|ver|v|release|build)[ .:=]{0,2})"
          r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ip6": r"(?<![\p{L}\p{N}:.])(?=[a-fA-F]{0,3}\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
           r"|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "card": r"(?<![\d.-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
             r"|(?=0(?:[ /-]?\d){9,10}(?![ /-]?\d))0\d{2,4}[ /-]\d{3,8}(?:[ -]\d{3,4})?)(?![\p{N}])",
    "man": _person(MAN, MEN),
    "woman": _person(WOMAN, WOMEN),
    "person": _person(DOCTOR),
}
ENTITY = "|".join(p for p in PATTERNS.values())
NAME = rf"^((?:{MAN}|{WOMAN}|{DOCTOR})\.? )?(?:({PART})( ))?({PART})$"
PEOPLE = ("man", "woman", "person")


# After so many attempts a surrogate gets another letter or digit.
TRIES = 5

# Issuers of payment cards; other long numbers are left alone.
CARD = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"


def luhn_rest(digits: Column) -> Column:
    """Sum by which card numbers are checked, modulo 10: 0 if they are valid."""
    value = lambda c, i: F.when((F.length(digits) - i) % 2 == 1, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0))
    return F.aggregate(F.transform(F.split(digits, ""), value), F.lit(0), lambda a, b: a + b) % 10


def _part(kind: str | Column, value: Column) -> Column:
    return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))


def _kind(entity: Column) -> Column:
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(entity.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return F.coalesce(kind, F.lit("phone"))


def _parts(entity: Column) -> Column:
    """An entity as parts to replace and parts to keep (kind null): a name is
    its title, first name and surname, so that "Mr. Smith" stays the surname
    of "Mr. John Smith"."""
    kind, piece = _kind(entity), lambda i: F.regexp_extract(entity, NAME, i)
    kept = F.lit(None).cast("string")
    # A known given name is the same person's with any title and with none.
    gender = F.when(piece(2).isin(WOMEN), "woman").when(piece(2).isin(MEN), "man").otherwise(kind)
    name = F.filter(F.array(_part(kept, piece(1)), _part(gender, piece(2)), _part(kept, piece(3)), _part("surname", piece(4))),
                    lambda part: part["value"] != "")
    digits = F.regexp_replace(entity, "[^0-9]", "")
    kind_or_none = F.when((kind != "card") | (digits.rlike(CARD) & (luhn_rest(digits) == 0)), kind)
    return F.when(kind.isin(*PEOPLE), name).otherwise(F.array(_part(kind_or_none, entity)))


def identity(kind: Column, value: Column) -> Column:
    """What two spellings of one entity share: letter case does not matter,
    nor do the separators of numbers."""
    return F.when(kind.isin("phone", "card", "iban", "ssn"), F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}]", "")).otherwise(F.lower(value))


def _draw(kind: Column, name: Column, attempt: Column, key: str) -> Column:
    """Replacement for the lower-case letters and digits of an identity, drawn
    by a keyed hash: letters for letters of the same script, digits for
    digits.  Names alternate consonants and vowels, and end by gender.  Names,
    addresses and phone numbers can be short, so that few of their length are
    free: theirs grow with the attempts."""
    more = F.when(kind.isin(*PEOPLE, "surname", "email", "phone"), F.floor(attempt / TRIES).cast("int")).otherwise(0)
    name = F.concat(F.repeat(F.substring(name, 1, 1), more), name)
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, name, attempt.cast("string")), 512)
    number = lambda i: F.conv(F.substring(digest, (i % 64) * 2 + 1, F.lit(2)), 16, 10).cast("int")
    pick = lambda letters, i: F.substring(F.lit(letters), number(i) % len(letters) + 1, F.lit(1))
    person, last = kind.isin(*PEOPLE, "surname"), F.length(name) - 1

    def letter(c: Column, i: Column) -> Column:
        spoken = F.when((kind == "woman") & (i == last), "a").when((kind == "man") & (i == last), pick("nkrs", i)).when(
            i % 2 == 0, pick("bdfgklmnprstvz", i)).otherwise(pick("aeiou", i))
        cyrillic = F.when((kind == "woman") & (i == last), "а").when((kind == "man") & (i == last), pick("нкрс", i)).when(
            i % 2 == 0, pick("бвгдзклмнпрст", i)).otherwise(pick("аеиоу", i))
        return (F.when(c.rlike("[0-9]"), pick("0123456789", i))
                .when(c.rlike(r"\p{IsCyrillic}"), cyrillic)
                .when(c.rlike(r"\p{L}") & person, spoken)
                .when((kind == "secret") & c.rlike("[a-f]"), pick("abcdef", i))
                .when(c.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz", i)).otherwise(c))

    drawn = F.array_join(F.transform(F.split(name, ""), letter), "")
    octets = F.concat_ws(".", *[(number(F.lit(i)) % 254 + 1).cast("string") for i in range(4)])
    # Reserved for documentation, so nothing sent there can reach anybody.
    groups = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(digest, 4 * i + 1, 4)) for i in range(6)])
    mail = F.concat(F.substring_index(drawn, "@", 1), F.lit("@"), F.substring(F.sha2(F.concat(F.lit(key), F.substring_index(name, "@", -1)), 256), 1, 8), F.lit(".example"))
    # A card keeps its issuer and gets the check digit that makes it valid.
    body = F.concat(F.substring(name, 1, 4), F.substring(drawn, F.lit(5), F.length(name) - 5))
    card = F.concat(body, ((10 - luhn_rest(F.concat(body, F.lit("0")))) % 10).cast("string"))
    # So does a phone number keep its country.
    phone = F.when(F.length(name) > 10, F.concat(F.substring(name, 1, 1), F.substring(drawn, F.lit(2), F.length(name)))).otherwise(drawn)
    return F.when(kind == "card", card).when(kind == "phone", phone).when(kind == "ip", octets).when(kind == "ip6", groups).when(kind == "email", mail).otherwise(drawn)


def _written(value: Column, drawn: Column) -> Column:
    """The drawn letters and digits in the places, and the letter case, of the
    value's own; what is drawn beyond them follows."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def put(state: Column, c: Column) -> Column:
        new = F.substring(drawn, state["at"], F.lit(1))
        new = F.when(c.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)
        used = c.rlike(r"[\p{L}\p{N}]")
        return F.struct(F.concat(state["text"], F.when(used, new).otherwise(c)).alias("text"), (state["at"] + used.cast("int")).alias("at"))

    def end(state: Column) -> Column:
        rest = F.substring(drawn, state["at"], F.length(drawn))
        return F.concat(state["text"], F.when(value == F.upper(value), F.upper(rest)).otherwise(rest))

    return F.aggregate(F.split(value, ""), start, put, end)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate`` of every distinct ``kind`` and ``name``.

    A surrogate that another entity has already, or that is a real entity of
    the corpus, is drawn again, so distinct entities stay distinct."""
    entities = stored(entities.distinct(), "entities")
    open_rows, done = entities.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = open_rows.withColumn("surrogate", _draw(F.col("kind"), F.col("name"), F.col("attempt"), key))
        real = entities.select(F.col("kind").alias("k"), F.col("name").alias("taken"), F.lit(True).alias("real"))
        drawn = drawn.join(real, (F.col("kind") == F.col("k")) & (F.col("surrogate") == F.col("taken")), "left").drop("k", "taken")
        if done is not None:
            old = done.select(F.col("kind").alias("k"), F.col("surrogate").alias("taken"), F.lit(True).alias("used"))
            drawn = drawn.join(old, (F.col("kind") == F.col("k")) & (F.col("surrogate") == F.col("taken")), "left").drop("k", "taken")
        else:
            drawn = drawn.withColumn("used", F.lit(None).cast("boolean"))
        turn = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("name"))
        fine = (turn == 1) & F.col("real").isNull() & F.col("used").isNull()
        drawn = stored(drawn.withColumn("fine", fine), "surrogates")
        good = drawn.where("fine").select("kind", "name", "surrogate")
        done = good if done is None else done.unionByName(good)
        open_rows = drawn.where("not fine").select("kind", "name", (F.col("attempt") + 1).alias("attempt"))
        if open_rows.isEmpty():
            return done


def replace_entities(docs: DataFrame, key: str = "tidewater") -> DataFrame:
    """Documents with personal data and secrets replaced.

    Returns ``doc_id``, ``text`` and ``n_replaced``.  One entity has the same
    surrogate in all documents and spellings, different ones differ, and kind,
    format, script and (where title or given name tell it) gender stay.  Another ``key`` gives
    other surrogates.  A null text stays null; text without entities is
    returned as it is; repeated rows stay repeated."""
    found = F.regexp_extract_all("text", F.lit(ENTITY), 0)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), found.alias("found"))
    rows = rows.withColumn("n", F.coalesce(F.greatest(F.size("found"), F.lit(0)), F.lit(0)).cast("long"))
    rows = stored(rows, "entity-rows")
    hits = rows.where("n > 0").dropDuplicates(["row"]).select("row", F.posexplode("found").alias("at", "entity"))
    parts = hits.select("row", "at", F.posexplode(_parts(F.col("entity"))).alias("piece", "part")).select("row", "at", "piece", "part.*")
    parts = stored(parts.withColumn("name", F.when(F.col("kind").isNotNull(), identity(F.col("kind"), F.col("value")))), "entity-parts")
    table = stored(surrogates(parts.where("kind is not null").select("kind", "name"), key), "surrogate-table")
    named = parts.join(table, ["kind", "name"], "left")
    whole = F.col("kind").isin("ip", "ip6", "email")
    new = F.when(F.col("surrogate").isNull(), F.col("value")).when(whole, F.col("surrogate")).otherwise(
        _written(F.col("value"), F.regexp_replace("surrogate", r"[^\p{L}\p{N}]", "")))
    lists = named.select("row", "at", "surrogate", F.struct("at", "piece", new.alias("new")).alias("p")).groupBy("row").agg(
        F.array_sort(F.collect_list("p")).alias("parts"), F.count_distinct(F.when(F.col("surrogate").isNotNull(), F.col("at"))).alias("replaced"))
    lists = stored(lists, "replacements")
    changed = rows.where("n > 0").join(lists, "row")
    joined = F.transform(F.sequence(F.lit(0), F.col("n").cast("int") - 1), lambda i: F.array_join(
        F.transform(F.filter("parts", lambda p: p["at"] == i), lambda p: p["new"]), ""))
    gaps = F.split("text", ENTITY, -1)
    text = F.array_join(F.zip_with(gaps, joined, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return changed.select("doc_id", text.alias("text"), F.col("replaced").alias("n_replaced")).unionByName(
        rows.where("n = 0").select("doc_id", "text", F.col("n").alias("n_replaced")))


def private_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a folder without personal data and secrets."""
    return replace_entities(read_table(spark, base, "documents"))
