"""Ready-made corpus jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (classifier, decontamination, licenses, mixing, near_duplicates, page_text as pages, quality,
                       repeated_lines, repeated_passages, secrets, sharding, whitening)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition counts, distances from the language's usual text, and the verdict for every document."""
    rules = quality.quality_rules(_table(spark, sf_dir, "documents"))
    counts = [f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                       "base_failed", "kept", "class_distance", "word_distance")]
    return rules.select("doc_id", *counts)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with its items."""
    return decontamination.contaminated_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from training."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = classifier.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def uniform_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in random order over eight shards whose counts differ by one at most."""
    text = F.col("text")
    digests = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    return sharding.shuffle_into_shards(digests, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = licenses.scan_licenses(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    own = F.col("license")
    return found.select(
        "doc_id", own["n_words"].alias("n_words"), F.size(own["places"]).cast("long").alias("n_base"),
        F.array_min(own["places"]).alias("first_word"), F.array_max(own["places"]).alias("last_word"),
        F.array_join(own["base_labels"], ",").alias("base_labels"), F.array_join(own["labels"], ",").alias("labels"),
        own["score"].alias("score"))


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that a repeated 200-byte passage covers, and a digest of the others."""
    return repeated_passages.remove_repeated_passages(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, sf_dir, "documents"))


def line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the runs of lines that stood in an earlier one."""
    return repeated_lines.remove_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order in which documents are drawn so that every source keeps its target weight."""
    return mixing.mixture(_table(spark, sf_dir, "documents").select("doc_id", "source"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by format and the places of all."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(places(known), 256).alias("base_sha256"), places("secrets").alias("spans"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight components along which embeddings differ most, at equal variance.

    ``deviation`` is null where it is too great for a long; the operator's own column has no such limit.
    """
    vectors = whitening.fixed_point(_table(spark, sf_dir, "embeddings").select("vec_id", "embedding"), "embedding",
                                    scale=1024, shift=100_000)
    model = whitening.fit(vectors, "embedding", components=8)
    found = whitening.whiten(vectors, model, "embedding").select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, without menus, notices, adverts, comments and the like."""
    given = _table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return pages.with_main_text(given, pages.train(given)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
