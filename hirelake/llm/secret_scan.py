"""Secrets in texts: known forms, and strings too random to be words.

Known forms are found by pattern: values assigned to names such as ``password``,
access key ids, and long hexadecimal strings.  Besides, every long unbroken string
is a candidate.  A window slides over it; on each step only the counts of the
character that enters and of the one that leaves change, and with them the
window's Shannon entropy.  Windows above the limit of the string's character class
make a span.  Candidates on the allow list (plain words, plain numbers, samples)
are suppressed.  Known forms are cut out of a candidate, and what is left on either
side is measured by itself.

Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.common import read, text_of

#: Kind, pattern, the group that holds the value, and the value's least length.
FORMS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
]
#: Candidates for the entropy windows.
LONG_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
#: Character class of a candidate (first that fits) and the bits a character from which a window counts as random.
#: About 19 in 20 windows of random characters reach the limits of the letter and digit classes.
ENTROPY_LIMITS = [("hex_entropy", r"^[0-9A-Fa-f]+$", 3.0), ("lower_entropy", r"^[a-z0-9]+$", 3.45),
                  ("upper_entropy", r"^[A-Z0-9]+$", 3.45), ("alnum_entropy", r"^[A-Za-z0-9]+$", 3.75),
                  ("base64_entropy", r"", 3.9)]
#: Candidates that are never secrets.
ALLOWED = [r"^[A-Za-z]?[a-z]+$", r"^[A-Z]+$", r"^[0-9/_-]+$", r"(?i)example|sample|dummy"]
#: Paths, names and dates are made of words, and are never secrets either.  Such a string has nothing of one of these:
#: digits beside letters, capitals that start no word, long numbers; or other than small letters and digits, very short
#: words, five consonants in a row, long numbers.  One in 60 random strings of 20 small letters and digits has neither.
BREAKS_OF_WORDS = [r"[0-9][A-Za-z]|[A-Za-z][0-9]|[A-Z](?![a-z])|[0-9]{5}",
                   r"[^a-z0-9]|(?<![a-z])[a-z]{1,3}(?![a-z])|[b-df-hj-np-tv-xz]{5}|[0-9]{5}"]

_SPANS = "array<struct<start:int,kind_no:int,end:int,kind:string,value:string>>"
_KINDS = [form[0] for form in FORMS] + [name for name, _, _ in ENTROPY_LIMITS]


def _span(start: Column, end: Column, kind: Column, value: Column) -> Column:
    number = F.array_position(F.array(*map(F.lit, _KINDS)), kind)
    return F.struct(start.cast("int").alias("start"), number.cast("int").alias("kind_no"),
                    end.cast("int").alias("end"), kind.alias("kind"), value.alias("value"))


def _placed(text: Column, pattern: str, matches: Column, kind: Column) -> Column:
    """The matches as spans: the texts between them give their positions."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done, pair):
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        return F.struct(end.alias("at"), F.when(
            pair["match"].isNotNull(), F.concat(done["spans"], F.array(_span(begin, end, kind, pair["match"])))
        ).otherwise(done["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
    return F.when(F.size(matches) > 0, F.aggregate(pairs, start, step, lambda d: d["spans"])
                  ).otherwise(F.array().cast(_SPANS))


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def _random_part(value: Column, limit: Column) -> Column:
    """From the first to the last window of ``value`` above ``limit``: struct(first, last), null if none.

    ``counts`` has one letter for each ASCII character, A for none in the window, B for
    one and so on.  ``sum`` is the sum of n * log2(n) over these counts n.  A step
    changes both by the character that leaves and the one that enters.  ``limit`` is
    carried along, as Spark would otherwise derive it from the whole string at each step."""
    none = F.lit(None).cast("int")
    start = F.struct(limit.alias("limit"), F.lit(0).alias("at"), F.lit(0.0).alias("sum"), F.lit("A" * 128).alias("counts"), none.alias("first"), none.alias("last"))

    def moved(done, char, by):
        place = F.ascii(char) + 1
        n = F.ascii(F.substring(done["counts"], place, F.lit(1))) - ord("A")
        return F.when(char.isNull(), done).otherwise(F.struct(
            done["limit"].alias("limit"), done["at"].alias("at"), (done["sum"] + _weight(n + by) - _weight(n)).alias("sum"),
            F.overlay(done["counts"], F.char(n + by + ord("A")), place, F.lit(1)).alias("counts"),
            done["first"].alias("first"), done["last"].alias("last")))

    def step(done, pair):
        at = done["at"] + 1
        random = (at >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - done["sum"] / WINDOW >= done["limit"])
        return F.struct(done["limit"].alias("limit"), at.alias("at"), done["sum"].alias("sum"), done["counts"].alias("counts"),
                        F.when(random, F.coalesce(done["first"], at - WINDOW)).otherwise(done["first"]).alias("first"),
                        F.when(random, at).otherwise(done["last"]).alias("last"))

    # Each change is a step of its own, so that Spark calculates it once: out, in, then the verdict.
    characters = F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))
    leaving = F.concat(F.array_repeat(F.lit(None).cast("string"), WINDOW), characters)
    changes = F.flatten(F.zip_with(leaving, characters, lambda out, in_: F.when(in_.isNotNull(), F.array(
        F.struct(out.alias("char"), F.lit(-1).alias("by")), F.struct(in_.alias("char"), F.lit(1).alias("by")),
        F.struct(F.lit(None).cast("string").alias("char"), F.lit(0).alias("by")))).otherwise(
        F.array().cast("array<struct<char:string,by:int>>"))))
    return F.aggregate(changes, start, lambda done, c: F.when(c["by"] == 0, step(done, c)).otherwise(moved(done, c["char"], c["by"])))


def _without_known(s: Column) -> Column:
    """The parts of a candidate outside the ``known`` spans that are long enough for a window."""
    start = F.struct(s["start"].alias("at"), F.array().cast(_SPANS).alias("parts"))

    def part(begin, end):
        return F.when(end - begin >= WINDOW, F.array(_span(
            begin, end, F.lit(""), F.substring(s["value"], begin - s["start"] + 1, end - begin)))
        ).otherwise(F.array().cast(_SPANS))

    def step(done, k):
        return F.struct(F.greatest(done["at"], k["end"]).alias("at"),
                        F.concat(done["parts"], part(done["at"], k["start"])).alias("parts"))

    inside = F.filter("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return F.aggregate(inside, start, step, lambda d: F.concat(d["parts"], part(d["at"], s["end"])))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``known`` and ``random``, both arrays of
    spans struct(start, kind_no, end, kind, value) in order.  Null counts as empty."""
    every = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    rows = rows.select("*", *[every(pattern).alias(kind) for kind, pattern, _, _ in FORMS], every(LONG_STRING).alias("long"))

    def known(kind, pattern, group, least):
        value = (lambda s: F.regexp_extract(s["value"], pattern, group)) if group else (lambda s: s["value"])
        return F.filter(_placed(F.col("text"), pattern, F.col(kind), F.lit(kind)), lambda s: F.length(value(s)) >= least)

    def allowed(s):
        words = [~F.rlike(s["value"], F.lit(breaks)) for breaks in BREAKS_OF_WORDS]
        return F.rlike(s["value"], F.lit("|".join(f"(?:{p})" for p in ALLOWED))) | words[0] | words[1]

    rows = rows.select("id", F.array_sort(F.concat(*[known(*form) for form in FORMS])).alias("known"),
                       _placed(F.col("text"), LONG_STRING, F.col("long"), F.lit("")).alias("long"))
    rows = rows.withColumn("long", F.filter(F.flatten(F.transform("long", _without_known)), lambda s: ~allowed(s)))

    def measured(s):
        kind, limit = F.lit(None).cast("string"), F.lit(None).cast("double")
        for name, characters, bits in reversed(ENTROPY_LIMITS):
            fits = F.rlike(s["value"], F.lit(characters))
            kind, limit = F.when(fits, F.lit(name)).otherwise(kind), F.when(fits, F.lit(bits)).otherwise(limit)
        return F.struct(s.alias("span"), kind.alias("kind"), _random_part(s["value"], limit).alias("part"))

    def cut(m):
        start, part = m["span"]["start"], m["part"]
        return _span(start + part["first"], start + part["last"], m["kind"],
                     F.substring(m["span"]["value"], part["first"] + 1, part["last"] - part["first"]))

    found = F.filter(F.transform("long", measured), lambda m: m["part"]["first"].isNotNull())
    return rows.select(F.col("id").alias(id_col), "known", F.transform(found, cut).alias("random"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the known forms, their checksum, and all spans for every stored document."""
    found = find_secrets(read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(form[0]) for form in FORMS],
                        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
                        _joined(F.array_sort(F.concat("known", "random"))).alias("spans"))
