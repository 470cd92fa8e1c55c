"""Find benchmark passages in documents by spaced seeds and ungapped extension.

A seed is a mask over consecutive words: it hashes the words at some positions
and ignores the others, so a replaced word in an ignored place does not hide a
match.  Seeds of all documents are looked up among those of the benchmark.
Around each hit both texts are compared word by word to either side.  An equal
word counts 1 and a different one -4, and the best-scoring stretch is the
match, so at least four fifths of its words agree.  A short item with a few
replaced words has no long stretch; so an item also matches if four fifths
of all its words stand at their places around the hit.

Words are runs of letters and digits, in any case.  Defined results: null and
empty texts match nothing, and so do benchmark items of fewer words than a
mask.  An item shorter than the required overlap can only match by its four fifths.
Repeated rows are found alike; other columns play no part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.tables import free_name, numbered, stored

#: Places of a mask that are hashed; the places between are ignored.
MASKS = ((0, 1, 3, 4, 6, 8), (0, 2, 3, 5, 7, 8), (0, 1, 2, 6, 7, 8))
SPAN = 9
#: Benchmark seeds that one broadcast may hold, three numbers each. More are looked up in further blocks.
SEEDS_PER_BLOCK = 1_000_000
#: Words of a text whose seeds are looked up together. All hits of one piece are held at once, each with the piece.
PIECE_WORDS = 256


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(text)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pieces(texts: DataFrame, longest: int) -> DataFrame:
    """Cut ``words`` into pieces with ``longest`` words of the text around them: those from ``first`` to ``last`` are its own.

    A text with many hits is so never copied for each of them.
    """
    words, core = F.col("words"), max(PIECE_WORDS, longest)
    starts = F.when(F.size(words) >= SPAN, F.sequence(F.lit(0), F.size(words) - SPAN, F.lit(core)))

    def piece(start: Column) -> Column:
        first = F.least(start, F.lit(longest))
        return F.struct(first.alias("first"), F.slice(words, start - first + 1, first + core + longest).alias("words"))

    cut = texts.select("row", F.explode(F.transform(starts, piece)).alias("piece"))
    return cut.select("row", "piece.words", "piece.first", (F.col("piece.first") + core - 1).alias("last"))


def _seeds(table: DataFrame, words: str, at: str, seed: str, first: Column, last: Column) -> DataFrame:
    """One row per mask and word position from ``first`` to ``last``."""
    places = F.when(F.size(words) >= SPAN, F.sequence(first, F.least(last, F.size(words) - SPAN)))
    placed = table.select("*", F.explode(places).alias(at))
    return placed.select("*", F.explode(F.array(*[
        F.xxhash64(F.lit(m), *[F.get(words, F.col(at) + k) for k in mask]) for m, mask in enumerate(MASKS)
    ])).alias(seed))


def _stretch(a: Column, b: Column) -> Column:
    """Equal words in the best-scoring stretch that starts where both arrays do."""
    n = F.least(F.size(a), F.size(b))
    scores = F.zip_with(F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: F.when(x == y, 1).otherwise(-4))
    start = F.struct(F.lit(0).alias("score"), F.lit(0).alias("equal"), F.lit(0).alias("best"), F.lit(0).alias("found"))

    def step(s: Column, x: Column) -> Column:
        score, equal = s["score"] + x, s["equal"] + F.when(x > 0, 1).otherwise(0)
        better = score > s["best"]
        return F.struct(score.alias("score"), equal.alias("equal"), F.when(better, score).otherwise(s["best"]).alias("best"),
                        F.when(better, equal).otherwise(s["found"]).alias("found"))

    return F.aggregate(scores, start, step, lambda s: s["found"])


def benchmark_matches(rows: DataFrame, benchmark: DataFrame, min_words: int = 13,
                      item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items found in each text: columns ``row``, ``item`` and ``n_words``, the longest overlap.

    ``rows`` has the columns ``row`` and ``text``.
    """
    items = stored(benchmark.select(F.col(item).alias("item"), _words(item_text).alias("item_words")).withColumn(
        "item_row", F.monotonically_increasing_id()), "benchmark-items")
    seeds = stored(_seeds(items.drop("item"), "item_words", "item_at", "seed", F.lit(0), F.size("item_words")).drop(
        "item_words"), "benchmark-seeds")
    longest = max(items.agg(F.max(F.size("item_words"))).first()[0] or 0, SPAN)
    blocks = 1 + seeds.count() // SEEDS_PER_BLOCK
    pieces = _pieces(rows.select("row", _words("text").alias("words")), longest)
    texts = _seeds(pieces, "words", "at", "seed", F.col("first"), F.col("last")).drop("first", "last")

    found = []
    for block in range(blocks):
        part = seeds if blocks == 1 else seeds.where(F.pmod("seed", F.lit(blocks)) == block)
        found.append(texts.join(F.broadcast(part), "seed"))
    words, at, own, own_at = F.col("words"), F.col("at"), F.col("item_words"), F.col("item_at")
    after = _stretch(F.slice(words, at + 1, F.size(own)), F.slice(own, own_at + 1, F.size(own)))
    back = F.least(at, own_at)
    before = _stretch(F.reverse(F.slice(words, at - back + 1, back)), F.reverse(F.slice(own, own_at - back + 1, back)))
    in_place = F.size(F.filter(own, lambda word, i: word == F.get(words, at - own_at + i)))
    # Only hits need the items' words.
    hits = reduce(DataFrame.unionByName, found).join(items, "item_row").select(
        "row", "item", F.size(own).alias("size"), (after + before).alias("n_words"), in_place.alias("in_place"))
    # Filtered after the sum: as a join condition, the comparison would copy a text's words for each of its seeds.
    longest = hits.groupBy("row", "item").agg(
        F.max("n_words").alias("n_words"), F.max("in_place").alias("in_place"), F.max("size").alias("size"))
    whole = F.col("in_place") * 5 >= F.col("size") * 4
    return longest.where(whole | (F.col("n_words") >= min_words)).select(
        "row", "item", F.greatest("n_words", F.when(whole, F.col("in_place"))).alias("n_words"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document that holds a benchmark passage: its key, the items and the longest overlap."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    found = benchmark_matches(rows.select(F.struct("row", "key").alias("row"), "text"), benchmark)
    return found.groupBy("row").agg(
        F.sort_array(F.collect_set("item")).alias("item_ids"), F.max("n_words").alias("n_words")
    ).select(F.col("row.key").alias(key), "item_ids", "n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without a benchmark passage, with their columns as they are."""
    (row,) = free_name(docs, "row")
    whole = numbered(docs, row)
    found = benchmark_matches(whole.select(F.col(row).alias("row"), F.col(text).alias("text")), benchmark)
    return whole.join(found.select(F.col("row").alias(row)).distinct(), row, "left_anti").select(*docs.columns)
