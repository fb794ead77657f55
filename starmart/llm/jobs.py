"""The corpus operators applied to a folder of tables.

Each job takes (spark, base), where ``base`` holds ``documents``, ``labels``, ``pages``,
``benchmark`` and ``embeddings`` as Parquet, and covers every row and every whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.io import read_parquet_table
from starmart.llm import simhash
from starmart.llm.byte_bpe import Codec, token_count
from starmart.llm.compression_quality import CompressionModel, fit, quality_score
from starmart.llm.decontamination import with_contamination
from starmart.llm.html_text import extract_text
from starmart.llm.katz_backoff import score_texts
from starmart.llm.quality_rules import score_quality
from starmart.llm.substring_dedup import remove_repeats
from starmart.llm.token_rollups import TokenRollup
from starmart.llm.url_templates import judge_urls, path_of
from starmart.llm.whitening import whiten
from starmart.session import work_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Score from which a document counts as good.
GOOD = 0.3
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def ranks_path(folder: str | None = None) -> str:
    """The tokenizer's rank file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def _held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by checksum of the id; their labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word, symbol and repetition counts per document, and whether the rules keep it."""
    return score_quality(read_parquet_table(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    found = simhash.near_duplicates(read_parquet_table(spark, base, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def quality_model(spark: SparkSession, docs: DataFrame, base: str) -> CompressionModel:
    """The compression classifier fitted on the labels outside the held-out fifth."""
    labels = read_parquet_table(spark, base, "labels").filter(~_held_out(F.col("doc_id")))
    return fit(docs, labels, "quality")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each document's quality score and whether it counts as good."""
    docs = read_parquet_table(spark, base, "documents")
    scored = docs.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), quality_model(spark, docs, base)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def token_totals(spark: SparkSession, base: str) -> DataFrame:
    """Documents and tokens per source and language, kept up to date over four batches.

    Documents enter with an estimate from their length and are revised once the tokenizer
    has counted them.  Those labelled toxic are withdrawn for a review and enter again
    after it, so the totals cover every document.
    """
    codec, docs = Codec(spark, ranks_path()), read_parquet_table(spark, base, "documents")
    toxic = read_parquet_table(spark, base, "labels").filter("toxic = 1").select("doc_id")
    counted = docs.select(
        "doc_id", "source", "lang", F.lit(RANKS_FILE.partition(".")[0]).alias("tokenizer"),
        F.floor(F.coalesce("n_chars", F.lit(0)) / 4).alias("old_tokens"),
        token_count(codec.encode(F.col("text"))).alias("n_tokens"),
    ).checkpoint()
    rollup = TokenRollup(spark, work_path(spark, "token-totals"))
    estimated = counted.withColumn("n_tokens", F.col("old_tokens"))
    rollup.commit("1-arrived", estimated.withColumn("change", F.lit("insert")))
    rollup.commit("2-counted", counted.withColumn("change", F.lit("revise")))
    withdrawn = counted.join(toxic, "doc_id", "left_semi")
    rollup.commit("3-withdrawn", withdrawn.withColumn("change", F.lit("delete")))
    rollup.commit("4-returned", withdrawn.withColumn("change", F.lit("insert")))
    return rollup.totals()


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the quality of its template's documents.

    The last number in a page's path is the id of the document made from it.  A document
    with several labels counts as the worst of them.
    """
    labels = read_parquet_table(spark, base, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
    document = F.regexp_extract(path_of(F.col("url")), r"([0-9]+)[^/0-9]*/?$", 1).try_cast("long")
    pages = read_parquet_table(spark, base, "pages").select("page_id", "url", document.alias("doc_id"))
    return judge_urls(pages.join(labels, "doc_id", "left"), URL_RULES)


def label_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, doc_id, quality, toxic): the labels of the document that each page shows.

    The last part of the URL's path names the document: its number, with or without
    ``.html``.  Pages whose URL names no labelled document are left out.
    """
    number = F.regexp_extract(path_of(F.col("url")), r"/([0-9]+)(\.html)?/?$", 1).try_cast("long")
    return pages.select("page_id", number.alias("doc_id")).join(labels, "doc_id").select("page_id", "doc_id", "quality", "toxic")


def page_labels(spark: SparkSession, base: str) -> DataFrame:
    """Quality labels by page."""
    return label_pages(read_parquet_table(spark, base, "pages"), read_parquet_table(spark, base, "labels"))


def passage_dedup(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    cut = remove_repeats(read_parquet_table(spark, base, "documents")).select("doc_id", "deduplicated.*")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def _token_digests(codec: Codec, docs: DataFrame) -> DataFrame:
    encoded = docs.select("doc_id", codec.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", codec.decode(F.col("ids")).alias("bytes"))
    return decoded.select(
        "doc_id", token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count per document, with digests of its ids and of the text decoded from them."""
    return _token_digests(Codec(spark, ranks_path()), read_parquet_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_parquet_table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_parquet_table(spark, base, "documents").select("doc_id", "text")
    found = with_contamination(docs, read_parquet_table(spark, base, "benchmark"), "c")
    return found.select(
        "doc_id", "c.n_words", "c.n_hit", F.size("c.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("c.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("c.n_hit") > 0).alias("contaminated"), F.col("c.matches").alias("matches"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding along the four directions of largest variance, scaled to unit variance."""
    return whiten(read_parquet_table(spark, base, "embeddings"))


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is to a language model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_parquet_table(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
