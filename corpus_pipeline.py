"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, and all but the last return the columns of
``documents``. Between stages the documents are written as Parquet, so each stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.jobs import held_out
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.packing import packed_sequences
from marquee.llm.source_mix import mixed_documents
from marquee.llm.staging import staged
from marquee.llm.suffix_dedup import remove_repeats
from marquee.llm.toxicity import fit_toxicity, without_toxic
from marquee.sources.tables import table_path

#: A passage of over fifty words is removed wherever it stands, and so is one of as many bytes as some fifty words of prose.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 256
#: Near duplicates share so much of their runs of five words.
SIMILAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` doesn't find toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~held_out())
    return without_toxic(docs, fit_toxicity(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least id."""
    docs = docs.withColumn("_row", F.struct("doc_id", F.xxhash64("text").alias("text")))
    groups = near_duplicates(docs, id_col="_row", percent=SIMILAR_PERCENT)
    kept = groups.where("kept").select("_row").distinct()
    return docs.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the passages that stand elsewhere too; ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c != "text"]
    left = remove_repeats(docs.withColumn("_others", F.struct(*others)), id_col="_others", min_bytes=PASSAGE_BYTES,
                          min_words=PASSAGE_WORDS)
    return left.select("_others.*", "text").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a mix of all sources by weight takes, each as often as it takes it."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' texts in training sequences."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``: one row per piece of a packed sequence."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
