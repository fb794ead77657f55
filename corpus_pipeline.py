"""Prepares the documents of a corpus for training, stage by stage.

Each stage takes all that its predecessor kept; its result is written and read again,
so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.io import read_parquet_table
from starmart.llm import jobs
from starmart.llm.byte_bpe import Codec, token_count
from starmart.llm.compression_quality import quality_score
from starmart.llm.decontamination import remove_contaminated
from starmart.llm.simhash import near_duplicates
from starmart.llm.substring_dedup import remove_repeats
from starmart.session import work_path


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.filter(quality_score(F.col("text"), jobs.quality_model(spark, docs, base)) >= jobs.GOOD)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once under the shared checkpoint folder and read from there."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a number that stays with its row; it is written first, since reading may deal rows anew."""
    return _stored(docs.withColumn("__row", F.monotonically_increasing_id()), "corpus-rows")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat this id, or if the whole group has no id, one row stays.
    """
    keyed = _with_row_keys(docs)
    groups = near_duplicates(keyed.select("__row", "text"), "__row").select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = (
        keyed.select("__row", "doc_id").join(groups, "__row")
        .groupBy("component_id").agg(F.min(order).alias("first")).select("first.__row")
    )
    return keyed.join(first, "__row", "left_semi").select(docs.columns)


def _placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__place``: different for every row, and in the order of the ids."""
    repeated = docs.groupBy("doc_id").count().filter("count > 1 or doc_id is null")
    if repeated.isEmpty():
        return docs.withColumn("__place", F.col("doc_id"))
    keyed = _with_row_keys(docs)
    in_order = keyed.select("doc_id", "__row").orderBy(F.asc_nulls_last("doc_id"), "__row")
    places = _stored(in_order.select("__row", F.monotonically_increasing_id().alias("__place")), "corpus-places")
    return keyed.join(places, "__row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without passages that an earlier one holds already."""
    cut = remove_repeats(_placed(docs), "__place", into="__cut")
    text = F.when(F.col("__cut.n_removed") > 0, F.col("__cut.kept")).otherwise(F.col("text"))
    renewed = cut.withColumn("text", text).drop("__cut")
    return renewed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return remove_contaminated(docs, read_parquet_table(spark, base, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Packed token ids of each document, with the text they decode to."""
    codec = Codec(spark, jobs.ranks_path())
    encoded = docs.select("doc_id", "source", "lang", codec.encode(F.col("text")).alias("ids"))
    decoded = codec.decode(F.col("ids")).cast("string").alias("text")
    return encoded.select("doc_id", "source", "lang", "ids", token_count(F.col("ids")).alias("n_tokens"), decoded)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_copy),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in order over the ``documents`` table of ``sf_dir``."""
    docs = read_parquet_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
