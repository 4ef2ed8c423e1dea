"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns a table; what it keeps is written
and read back as the next stage's documents. All but the last return the columns they got.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontaminate import remove_benchmark_text
from strata.llm.jaccard import near_copies
from strata.llm.languages import identify_language, learn_languages
from strata.llm.lines import drop_shared_lines
from strata.llm.packing import pack_documents
from strata.llm.storage import stored
from strata.sources.tables import table_path

#: Share of its character n-grams that a document's language must hold.
LEAST_LANGUAGE_SCORE = 0.2
#: Documents with more than this share of benchmark words are dropped, not cut.
MOST_BENCHMARK_WORDS = 0.5
SEQUENCE_TOKENS = 2048


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages: null texts, texts without letters, and noise."""
    judged = identify_language(docs.select(F.struct("*").alias("doc"), F.col("text").alias("text")), learn_languages(docs))
    kept = judged.filter((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select("doc.*")


def unshared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that three or more documents hold from all but the last of them."""
    return drop_shared_lines(docs, least_chars=20, least_docs=3)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; documents without id stay."""
    groups = near_copies(docs, width=5, percent=80)
    extra = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out passages of ten or more words that benchmark items hold."""
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    return remove_benchmark_text(docs, benchmark, width=10, max_share=MOST_BENCHMARK_WORDS)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, path, capacity=SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("language_id", known_language),
    ("line_dedup", unshared_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir))
    return docs
