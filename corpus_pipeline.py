"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the one before it kept and the folder of the
tables, and returns a DataFrame; all but the last keep the columns of documents. Stages are
written as Parquet and read again, so a lost executor repeats part of one stage only.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalelens.llm.boilerplate import remove_spread_lines
from resalelens.llm.language import UNKNOWN, identify_language, learn_languages
from resalelens.llm.mixing import mixed_documents
from resalelens.llm.ngram_join import drop_near_copies
from resalelens.llm.packing import pack_documents
from resalelens.llm.queries import vocabulary
from resalelens.session import fresh_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language learned from the labelled ones; a missing label is filled in."""
    others = tuple(c for c in docs.columns if c != "doc_id")
    named = identify_language(docs, learn_languages(docs), keep=others).where(F.col("lang_pred") != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that five or more sources repeat."""
    return remove_spread_lines(docs, min_sites=5).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group joined by a similarity of 0.8 or more on five-word shingles."""
    return drop_near_copies(docs, words=5, num=8, den=10)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order that training takes them, sources weighing 3, 1, 2 in turn."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, most_repeats=2)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2,048 tokens."""
    return pack_documents(docs, vocabulary(), capacity=2048)


STAGES: list[tuple[str, Stage]] = [
    ("language", known_language),
    ("boilerplate", without_boilerplate),
    ("near copies", one_of_near_copies),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
