"""Find secrets in texts: known formats, and strings that pass as random.

Three formats are taken as they are: values assigned to a name such as
``password``, access key ids, and long hexadecimal strings.  Beyond those,
every run of 20 or more letters, digits and ``+/_-`` with a letter and a digit
is a candidate.  Its encoding is inferred from its characters, and three tests
ask whether it could be drawn evenly from that alphabet: a chi-squared test of
its frequencies, the number of runs above and below the middle, and the
correlation of neighbours.  Fisher's method combines their p-values.

A long string gives itself away by a small p-value and a short one hardly
can, so p-values are ranked among candidates of like length.  Those that the
Benjamini-Hochberg rule rejects at ``level`` are not random; the others are
reported.  At most that share of the rejected are secrets after all.

Places count characters from 0, with an exclusive end.  Defined results: null
and empty texts have no spans.  Repeated rows are searched alike, and count
each in the ranks.  An existing column ``secrets`` is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.tables import free_name

ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Formats in the order in which spans that start together are listed.
FORMATS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}", "random": r"[A-Za-z0-9+/_-]{20,}"}
#: Alphabets by the encoding that they belong to, the smallest first.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "alphanumeric": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
}
SPAN = "array<struct<start:int,kind:int,stop:int,p:double,size:int>>"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression, but compute it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _worth_a_search(text: Column) -> tuple[Column, Column]:
    """Cheap tests that texts with an assignment, or with a long enough run for the other formats, pass."""
    small = F.lower(text)
    named = [F.contains(small, F.lit(name)) for name in ("passw", "secret", "token", "api")]
    return named[0] | named[1] | named[2] | named[3], text.rlike(FORMATS["random"])


def _matches(text: Column, pattern: str) -> Column:
    """Places of all matches: the lengths of what lies between them and of the matches, added up."""
    def placed(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.length)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string>>").alias("spans"))
        steps = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        return F.aggregate(F.filter(steps, lambda s: s["match"].isNotNull()), start, lambda a, s: F.struct(
            (a["at"] + s["gap"] + F.length(s["match"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct((a["at"] + s["gap"]).alias("start"), s["match"].alias("match")))).alias("spans"),
        ), lambda a: a["spans"])

    found = _bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: F.when(F.size(f) > 0, placed(f)))
    return F.coalesce(found, F.array().cast("array<struct<start:int,match:string>>"))


def tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z``, to about four places."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, F.lit(3.0))))


def randomness(token: Column) -> Column:
    """Combined p-value of the three tests; small for strings that are not random."""
    symbols = F.lit(ALPHABETS["base64"])
    for name, letters in reversed(list(ALPHABETS.items())[:-1]):
        symbols = F.when(token.rlike(f"^[{letters}]+$"), F.lit(letters)).otherwise(symbols)

    def tests(codes: Column, size: Column) -> Column:
        n, middle = F.size(codes).cast("double"), (size - 1) / 2
        same = _total(F.transform(F.array_distinct(codes), lambda c: F.pow(
            F.size(codes) - F.size(F.array_remove(codes, c)), F.lit(2.0))))
        uneven = (size * same / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

        above = _total(F.transform(codes, lambda c: F.when(c > middle, 1.0).otherwise(0.0)))
        changes = _total(F.transform(codes, lambda c, i: F.when(
            (i > 0) & ((c > middle) != (F.get(codes, i - 1) > middle)), 1.0).otherwise(0.0)))
        expected = 2 * above * (n - above) / n
        spread = F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(1e-9)))
        runs = F.when((above > 0) & (above < n), F.abs(changes - expected) / spread).otherwise(F.lit(8.0))

        mean = _total(F.transform(codes, lambda c: c.cast("double"))) / n
        square = _total(F.transform(codes, lambda c: F.pow(c - mean, F.lit(2.0))))
        product = _total(F.transform(codes, lambda c, i: F.coalesce((c - mean) * (F.get(codes, i + 1) - mean), F.lit(0.0))))
        serial = F.when(square > 0, F.abs(product / square + 1 / n) * F.sqrt(n)).otherwise(F.lit(8.0))

        chances = F.array(tail(uneven), 2 * tail(runs), 2 * tail(serial))
        half = -_total(F.transform(chances, lambda p: F.log(F.greatest(F.least(p, F.lit(1.0)), F.lit(1e-30)))))
        return F.exp(-half) * (1 + half + half * half / 2)

    return _bind(symbols, lambda letters: _bind(
        F.transform(F.sequence(F.lit(1), F.length(token)), lambda i: F.instr(letters, F.substring(token, i, F.lit(1))) - 1),
        lambda codes: tests(codes, F.length(letters).cast("double"))))


def _span(kind: int, tested: bool) -> Callable[[Column], Column]:
    """Turn a match of one format into a span."""
    def make(m: Column) -> Column:
        p = randomness(m["match"]) if tested else F.lit(None)
        length = F.length(m["match"])
        return F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), (m["start"] + length).alias("stop"),
                        p.cast("double").alias("p"), _length_class(length).alias("size"))

    return make


def _spans(text: Column) -> Column:
    """All spans of all formats, with p-values for the candidates."""
    parts = []
    named, long = _worth_a_search(text)
    for kind, (name, pattern) in enumerate(FORMATS.items()):
        found = _matches(F.when(named if name == "assign" else long, text), pattern)
        if name == "assign":
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], ASSIGNED, 1)) >= 6)
        if name == "random":
            found = F.filter(found, lambda m: m["match"].rlike("[0-9]") & m["match"].rlike("[A-Za-z]"))
        parts.append(F.transform(found, _span(kind, name == "random")))
    return F.sort_array(F.concat(*[part.cast(SPAN) for part in parts]))


def _length_class(n: Column) -> Column:
    """Lengths that differ by less than a quarter or so are ranked together; 64 classes at most."""
    return F.least(F.lit(63), F.floor(3 * F.log2(n.cast("double"))).cast("int"))


def rejection_limits(candidates: DataFrame, level: float) -> dict[int, float]:
    """For each length class, the p-value up to which the Benjamini-Hochberg rule rejects.

    ``candidates`` has the columns ``size`` and ``p``.  P-values are counted in
    steps of a tenth of a decade, so the result has a few rows however many there are.
    """
    step = F.ceil(10 * F.log10(F.greatest("p", F.lit(1e-12)))).cast("int")
    counts = candidates.groupBy("size", step.alias("step")).agg(F.count("*").alias("n"))
    ranked = counts.select(
        "size", F.pow(F.lit(10.0), F.col("step") / 10).alias("p"),
        F.sum("n").over(Window.partitionBy("size").orderBy("step")).alias("rank"),
        F.sum("n").over(Window.partitionBy("size")).alias("m"))
    limits = ranked.where(F.col("p") <= level * F.col("rank") / F.col("m")).groupBy("size").agg(F.max("p"))
    return {size: p for size, p in limits.collect()}


def find_secrets(docs: DataFrame, text: str = "text", level: float = 0.05) -> DataFrame:
    """Add ``secrets``: an array of ``start``, ``stop`` and ``kind``, ordered by start and then by format."""
    (spans,) = free_name(docs, "spans")
    found = docs.withColumn(spans, _spans(F.coalesce(F.col(text), F.lit(""))))
    candidates = found.select(F.explode(spans).alias("s")).select("s.*").where(F.col("p").isNotNull())
    limits = rejection_limits(candidates, level)
    limit = F.array(*[F.lit(limits.get(i, -1.0)) for i in range(64)])
    kept = F.filter(spans, lambda s: s["p"].isNull() | (s["p"] > F.get(limit, s["size"])))
    names = F.array(*map(F.lit, FORMATS))
    columns = [c for c in docs.columns if c.lower() != "secrets"]
    return found.select(*columns, F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), F.get(names, s["kind"]).alias("kind"))).alias("secrets"))
