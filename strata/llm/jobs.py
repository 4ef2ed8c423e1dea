"""Ready-made jobs over a folder of tables: each takes (spark, source_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.collocations import collocations
from strata.llm.decontaminate import benchmark_hits
from strata.llm.jaccard import near_copies
from strata.llm.languages import identify_language, learn_languages
from strata.llm.licenses import license_notices
from strata.llm.lines import shared_line_report
from strata.llm.manifest import dataset_manifest, digest_text, fold_proof, proof_digest, row_digest
from strata.llm.minhash import similar_texts
from strata.llm.packing import pack_documents
from strata.llm.pages import main_text
from strata.llm.passages import repeated_passage_report
from strata.llm.search import top_products
from strata.llm.secrets import SecretModel, ordinary_identifiers, random_strings, secret_spans
from strata.sources.tables import table_path


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose sets of four-word n-grams have a Jaccard similarity of 0.85 or more."""
    return near_copies(_read(spark, source_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document repeats ten or more consecutive words of a benchmark item."""
    return benchmark_hits(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"), width=10)


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines of 20 or more characters that three or more documents hold, and report what is left of each document."""
    return shared_line_report(_read(spark, source_dir, "documents"), least_chars=20, least_docs=3)


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """List passwords, tokens, keys and other random strings in every document."""
    docs = _read(spark, source_dir, "documents")
    return secret_spans(docs, SecretModel(random_strings(4000), ordinary_identifiers(docs)))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from learning."""
    docs = _read(spark, source_dir, "documents").withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False)))
    return identify_language(docs, learn_languages(docs.filter("NOT held_out"))).select("doc_id", "held_out", "lang_pred", "score")


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    return main_text(_read(spark, source_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every document with the licences that it names."""
    return license_notices(_read(spark, source_dir, "documents"))


def training_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with the tokenizer byte_bpe_50k.json of TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_read(spark, source_dir, "documents"), path, capacity=2048)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that an earlier document holds, and report what is left of each document."""
    return repeated_passage_report(_read(spark, source_dir, "documents"), width=50)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the ten best matches among all vectors for every hundredth vector."""
    vectors = _read(spark, source_dir, "embeddings")
    return top_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prove each document's place in the dataset, and find documents that lost their line breaks on delivery.

    Every second document, by a checksum of its id, is checked against a copy without line breaks.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    checked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    delivered = F.when(checked, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = _read(spark, source_dir, "documents")
    leaves = docs.select("doc_id", "source", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, delivered).alias("delivered"))
    proved = dataset_manifest(leaves, "source", ["doc_id"], "leaf").withColumn("folded_root", fold_proof(F.col("delivered"), F.col("proof")))
    texts = [digest_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")]
    proof = digest_text(proof_digest(F.col("proof"))).alias("proof_sha256")
    return proved.select("doc_id", *texts, proof, digest_text(F.col("folded_root")).alias("folded_root"), (F.col("folded_root") == F.col("root")).alias("verified"))


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the 2,000 phrases of two or three words that hold together best in each language."""
    return collocations(_read(spark, source_dir, "documents"), longest=3, least=10, overlap=50, top=2000)


def near_copies_to_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word n-grams have a Jaccard similarity of 0.85 or more."""
    return similar_texts(_read(spark, source_dir, "documents"), width=5, percent=85)
