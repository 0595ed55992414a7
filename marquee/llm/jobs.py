"""Each operator of this package over its whole table, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.collocations import collocations
from marquee.llm.embedding_dedup import near_equal_vectors
from marquee.llm.license_scan import license_notices
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.packing import packed_sequences
from marquee.llm.shards import shard_plan
from marquee.llm.source_mix import mixture
from marquee.llm.suffix_dedup import remove_repeats
from marquee.llm.toxicity import fit_toxicity, toxicity_scores
from marquee.llm.url_filter import judged_urls
from marquee.llm.vector_search import nearest_neighbours
from marquee.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def suffix_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that stand elsewhere too.

    Shorter passages of over fifty words stay; ``n_repeated`` counts their bytes with the removed ones.
    """
    return remove_repeats(_read(spark, root, "documents"), min_words=51, keep_short=True).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text", "n_repeated")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    return mixture(_read(spark, root, "documents"))


def near_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates(_read(spark, root, "documents"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(_read(spark, root, "documents"))


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in each document."""
    return license_notices(_read(spark, root, "documents"))


def url_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return judged_urls(_read(spark, root, "pages"))


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sixteen shards of equal size."""
    return shard_plan(_read(spark, root, "documents"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations(_read(spark, root, "documents"))


def embedding_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal vectors that each embedding belongs to."""
    return near_equal_vectors(_read(spark, root, "embeddings"))


def vector_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def held_out(id_col: str = "doc_id"):
    """A third of the documents, by a checksum of their id, whose labels are never trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def toxicity_job(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity of each document, judged by a model trained on labels that are not held out."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _read(spark, root, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
