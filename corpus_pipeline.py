"""Turn raw documents into shuffled training shards.

Each stage takes the session, the documents that the stage before kept, and the
folder of the other tables.  Its result is written and read again, so a stage
starts from files whatever happened before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.decontamination import drop_contaminated
from vigil.llm.mixing import mixture
from vigil.llm.near_duplicates import drop_near_duplicates
from vigil.llm.quality import keep_good_text
from vigil.llm.sharding import keep_order, shuffle_into_shards
from vigil.llm.tables import free_name, stored


def drop_bad_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good_text(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, so that each has its share of any stretch; every document comes once."""
    return mixture(docs).orderBy("position").select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal all documents at random to eight shards of equal size, each in the mixed order.

    That is the order of the stored files and of the rows in them.
    """
    (file, row) = free_name(docs, "file", "row")
    number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).try_cast("long")
    placed = docs.select("*", number.alias(file), F.col("_metadata.row_index").alias(row))
    return keep_order(shuffle_into_shards(placed, shards=8), [file, row]).drop(file, row)


STAGES = [
    ("quality rules", drop_bad_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", keep_unleaked),
    ("source mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result has its columns, ``shard`` and ``slot``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
