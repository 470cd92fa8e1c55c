"""Quality rules: repetition counts and divergence from the language's usual text.

Each document is compared with the reference of its own language in two
histograms: the classes of its characters and its common words.  The
references are averages over all long enough documents of the language, so
they follow the corpus.  The distance is the Jensen-Shannon distance, the
square root of the divergence in bits, between 0 and 1.

Defined results: a null or empty text has zero counts and fails the base rule.
A text below the minimum length, or of a language without a reference (null
too), is not judged by its histograms.  Repeated rows are judged alike, each
on its own.  Other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import free_name

#: The most frequent function words of each language that has a reference.
COMMON_WORDS = {
    "en": "the of and to in is that it for was with as on be by an at are this from".split(),
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo".split(),
}

WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
#: What is left of a text without its lower-case letters is split into these classes.
CHARACTER_CLASSES = {
    "space": SPACE,
    "upper": r"[A-Z\x{C0}-\x{DE}]+",
    "digit": r"[0-9]+",
    "punctuation": r"[.,;:!?'\"()-]+",
    "symbol": r"[#*$%&|<>]+",
}


def _covered_words(hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice."""
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ranked = F.concat(F.array(F.lit(None).cast("struct<h:bigint,i:int>")), ranked)

    def repeated(row: Column, k: Column, rows: Column) -> Column:
        return (k > 0) & (row["h"].eqNullSafe(F.get(rows, k - 1)["h"]) | row["h"].eqNullSafe(F.get(rows, k + 1)["h"]))

    # Binding an array to a lambda variable computes it once, not once per element.
    starts = F.flatten(F.transform(F.array(ranked), lambda rows: F.sort_array(F.transform(
        F.filter(rows, lambda row, k: repeated(row, k, rows)), lambda row: row["i"]))))
    return F.flatten(F.transform(F.array(starts), lambda at: F.transform(
        at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _common_counts(words: Column, common: Column) -> Column:
    """How often each of ``common`` occurs in ``words``, in that order."""
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})
    found = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(every)), "  "), F.lit(" "))
    return F.transform(F.array(found), lambda s: F.transform(common, lambda w: (
        (F.length(s) - F.length(F.replace(s, F.concat(F.lit(" "), w, F.lit(" ")), F.lit("")))) / (F.length(w) + 2))))[0]


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms that each sum to one."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", min_words: int = 50,
                  max_class_distance: float = 0.16, max_word_distance: float = 0.2) -> DataFrame:
    """Add a struct ``quality`` with the counts, both distances, ``base_failed`` and ``kept``.

    ``base_failed`` holds for under 10 words, or for over a fifth of the words
    in repeated five-word windows.  ``kept`` is false for those, and for texts
    of ``min_words`` or more that lie further from their language's reference
    than a limit.
    """
    spark = docs.sparkSession
    words, rest, classes, common, own, code, ref = free_name(
        docs, "words", "rest", "classes", "common", "common_words", "code", "reference")
    listed = F.broadcast(spark.createDataFrame(list(COMMON_WORDS.items()), f"{code} string, {own} array<string>"))
    whole = F.coalesce(F.col(text), F.lit(""))
    split = F.array_remove(F.split(F.regexp_replace(whole, SPACE, " "), " "), "")

    def without(column: Column, pattern: str) -> Column:
        return F.length(column) - F.length(F.regexp_replace(column, F.lit(pattern), F.lit("")))

    base = docs.join(listed, F.col(lang) == F.col(code), "left").withColumns({
        words: split, rest: F.regexp_replace(whole, r"[a-z\x{DF}-\x{FF}]+", "")})
    base = base.withColumns({
        classes: F.array(*[without(F.col(rest), p) for p in CHARACTER_CLASSES.values()]),
        common: _common_counts(F.col(words), F.col(own)),
    })

    length, n = F.length(whole), F.size(words)
    in_classes = F.concat(F.col(classes), F.array(length - _sum(F.col(classes)).cast("int")))
    class_shares = _shares(in_classes, length)
    word_shares = F.concat(_shares(F.col(common), n), F.array(1 - F.aggregate(
        F.col(common), F.lit(0.0), lambda a, x: a + x) / F.greatest(n, F.lit(1))))

    # A reference is the mean histogram of the language: one row per listed language.
    judged = base.where(F.col(code).isNotNull() & (n >= min_words)).select(
        code, class_shares.alias("c"), word_shares.alias("w"))
    wide = max(map(len, COMMON_WORDS.values())) + 1
    means = judged.groupBy(F.col(code).alias(f"{code}_of")).agg(
        F.array(*[F.avg(F.get("c", F.lit(i))) for i in range(len(CHARACTER_CLASSES) + 1)]).alias(f"{ref}_c"),
        F.array(*[F.avg(F.get("w", F.lit(i))) for i in range(wide)]).alias(f"{ref}_w"))
    joined = base.join(F.broadcast(means), F.col(code) == F.col(f"{code}_of"), "left")

    hashes = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed, line = free_name(joined, "hashes", "lines")
    joined = joined.withColumns({hashed: hashes, line: lines})
    repeats = F.when(F.size(F.array_distinct(hashed)) < F.size(hashed), _sum(_covered_words(F.col(hashed))))

    enough = n >= min_words
    measured = joined.withColumn("quality", F.struct(
        n.cast("long").alias("n_words"),
        (length - F.get(classes, F.lit(0))).cast("long").alias("word_chars"),
        F.get(classes, F.lit(list(CHARACTER_CLASSES).index("symbol"))).cast("long").alias("n_symbols"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("long").alias("n_dup_lines"),
        F.coalesce(repeats, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.when(enough, jensen_shannon(class_shares, F.col(f"{ref}_c"))).alias("class_distance"),
        F.when(enough, jensen_shannon(word_shares, F.col(f"{ref}_w"))).alias("word_distance"),
    ))
    q = F.col("quality")
    failed = (q["n_words"] < 10) | (100 * q["n_repeat_words"] > 20 * q["n_words"])
    scatter = 1 / F.sqrt(F.greatest(q["n_words"], F.lit(1)))
    far = F.coalesce(q["class_distance"] > max_class_distance + 0.7 * scatter, F.lit(False)) | F.coalesce(
        q["word_distance"] > max_word_distance + scatter, F.lit(False))
    kept = [c for c in docs.columns if c.lower() != "quality"]
    return measured.select(*kept, "quality").withColumn(
        "quality", q.withField("base_failed", failed).withField("kept", ~failed & ~far))


def keep_good_text(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that the rules keep, with their columns as they are."""
    # A filter would be pushed down with a copy of the whole measurement for each number that it compares.
    kept = F.filter(F.array("quality"), lambda q: q["kept"])
    names = [c for c in docs.columns if c.lower() != "quality"]
    if len(names) < len(docs.columns):
        (own,) = free_name(docs, "own_quality")
        given = next(c for c in docs.columns if c.lower() == "quality")
        return keep_good_text(docs.withColumnRenamed(given, own), text, lang).withColumnRenamed(own, given)
    return quality_rules(docs, text, lang).select(*names, F.explode(kept)).select(*names)
