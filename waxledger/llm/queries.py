"""Queries that run each corpus operator with its production settings over the full tables in a directory.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark` (item_id, text) and
`pages` (page_id, url, html). Queries that write files take an optional `output_dir`, which defaults to a new
directory on shared storage.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.llm.decontamination import find_benchmark_passages
from waxledger.llm.jaccard_join import jaccard_join
from waxledger.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from waxledger.llm.line_dedup import deduplicate_lines
from waxledger.llm.mixing import MixConfig, plan_mix, source_names
from waxledger.llm.quality_classifier import fit_quality_classifier, score_quality
from waxledger.llm.quality_rules import (
    apply_quality_rules,
    fit_likelihood_ratio,
    select_documents,
)
from waxledger.llm.token_counts import count_tokens
from waxledger.llm.token_store import read_token_store, write_token_store
from waxledger.llm.tokenization import read_tokenizer
from waxledger.llm.web_archive import read_captures, write_archive
from waxledger.sources.parquet import read_table, table_path
from waxledger.workspace import new_shared_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def default_mix_config(docs: DataFrame) -> MixConfig:
    return MixConfig(dict(zip(source_names(docs), cycle(SOURCE_WEIGHTS))))


def store_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` to a token store, read it back, and return each document's token offset, length and checksum."""
    path = output_dir or new_shared_path(docs.sparkSession, "tokens")
    write_token_store(docs, path, read_tokenizer(TOKENIZER, tokenizer_dir), END_ID)
    stored_docs = read_token_store(docs.sparkSession, path, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality statistics, and flag the documents that pass the base rules and resemble those labelled good."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted_docs = select_documents(
        docs, read_quality_labels(spark, data_dir).filter("label = 1")
    )
    return apply_quality_rules(docs, fit_likelihood_ratio(trusted_docs, docs))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        read_tokenizer(TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a reweighted corpus of the same size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, default_mix_config(docs))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive every page, then read each record back through the index and return its metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    path = output_dir or new_shared_path(spark, "archive")
    write_archive(pages, path)
    return read_captures(pages, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * n + 1, 5))::INT + 1] FOR n IN range(32)],
           ''
       ) AS payload_digest,
       if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Store the token ids of all documents, and read every document back."""
    return store_and_verify(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out the labels of a third of the ids for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(3).eqNullSafe(1)
    model = fit_quality_classifier(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the ids from training.

    `lang_pred` is the best-matching language and `score` is its margin. `rejected` marks low-confidence predictions.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5).eqNullSafe(0)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("margin").alias("score"),
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which benchmark items it matches."""
    return find_benchmark_passages(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
