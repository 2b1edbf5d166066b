"""The text operators applied to whole landed tables with production parameters.

Each function takes a session and the folder of the tables. The vocabulary file of token
counts and packing lies in the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resalelens.llm.boilerplate import remove_spread_lines
from resalelens.llm.filter_audit import failure_counts, filter_interactions
from resalelens.llm.html_text import extract_text
from resalelens.llm.language import identify_language, learn_languages
from resalelens.llm.licence_texts import NAMES, TEXTS
from resalelens.llm.licences import find_licences
from resalelens.llm.mixing import plan_mix
from resalelens.llm.neighbours import nearest_neighbours
from resalelens.llm.ngram_join import ngram_components
from resalelens.llm.packing import pack_documents
from resalelens.llm.personal_data import KINDS, find_personal_data
from resalelens.llm.prefix_trie import prefix_trie, turns_in_order
from resalelens.llm.quality import judge_quality
from resalelens.llm.tokens import token_counts
from resalelens.session import fresh_dir


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a 2,048-token context."""
    return token_counts(documents(spark, sf_dir), vocabulary(), limit=2048)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside a held-out quarter."""
    docs = documents(spark, sf_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = learn_languages(docs.where("not held_out"))
    return identify_language(docs, model, keep=("held_out",)).select("doc_id", "held_out", "lang_pred", "score")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents joined by a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return ngram_components(documents(spark, sf_dir), words=3, num=90, den=100)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of at most 2,048 tokens."""
    return pack_documents(documents(spark, sf_dir), vocabulary(), capacity=2048)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often and when training takes each document, with sources weighing 3, 1, 2 in turn."""
    return plan_mix(documents(spark, sf_dir), weights=(3, 1, 2), share=1.5, most_repeats=2).drop("place")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the rules and is no outlier of its language and source."""
    return judge_quality(documents(spark, sf_dir))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources repeat, and how many went."""
    return remove_spread_lines(documents(spark, sf_dir), min_sites=5, removed_col="n_removed")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=5)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every landed web page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document, with a digest of those of fixed format."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    fixed = F.filter("spans", lambda s: s["kind"] < KINDS.index("labelled"))
    return find_personal_data(documents(spark, sf_dir)).select(
        "doc_id", *[of_kind(k).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


#: Licence names whose places are reported one by one.
NAMED_LICENCES = ("mit license", "apache license", "general public license")


def licence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and the places of the three commonest names."""
    found = find_licences(documents(spark, sf_dir), [name for _, name in NAMES], [text for _, text in TEXTS])
    label = F.array(*[F.lit(label) for label, _ in (*NAMES, *TEXTS)])
    base = [k for k, (_, name) in enumerate(NAMES) if name in NAMED_LICENCES]
    named = F.filter("spans", lambda s: s["template"].isin(base))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: F.get(label, s["template"])))), ",")
    first = F.transform(named, lambda s: s["start"])
    return found.select("doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"), F.array_min(first).alias("first_word"),
                        F.array_max(first).alias("last_word"), labels(named).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The openings that conversations share once they are rebuilt around common ones.

    Conversation c takes its first h turns, h from 0 to 5 by a checksum of c, from the conversation
    whose number is c rounded down to hundreds, and goes on with its own turns after the first h.
    """
    own = turns_in_order(spark.read.parquet(f"{sf_dir}/conversations.parquet")).checkpoint()
    opening = own.where("conv_id % 100 = 0").select(F.col("conv_id").alias("lead"), F.slice("turns", 1, 5).alias("opening"))
    h = (F.crc32(F.col("conv_id").cast("string")) % 6).cast("int")
    rebuilt = F.concat(F.slice(F.coalesce("opening", F.array().cast("array<string>")), F.lit(1), h),
                       F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1))))
    return prefix_trie(own.withColumn("lead", F.expr("conv_id - conv_id % 100")).join(opening, "lead", "left").select("conv_id", rebuilt.alias("turns")))


def filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five text filters overlap in each language, whatever their order: A short, B repetitive, C shouting, D symbols, E copied."""
    path = f"{sf_dir}/documents.parquet"
    table = spark.read.parquet(path)
    docs = (spark.readStream.schema(table.schema).option("maxBytesPerTrigger", str(1 << 38))
            .parquet(path[:-1] + "[t]"))  # a stream takes a folder or a pattern, and this pattern matches either kind of table
    return filter_interactions(failure_counts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), fresh_dir(spark, "filter_audit"),
                                              groups=table.count() // 64 + 1))
