"""Corpus pipeline from raw documents to stored token ids: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Empty input
produces empty output. The auxiliary tables `labels` and `benchmark` are read from `sf_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from waxledger.llm.decontamination import drop_contaminated
from waxledger.llm.jaccard_join import drop_near_duplicates
from waxledger.llm.mixing import mix_documents
from waxledger.llm.quality_classifier import (
    fit_quality_classifier,
    filter_by_quality_score,
)
from waxledger.llm.queries import (
    read_corpus_table,
    read_quality_labels,
    default_mix_config,
    store_and_verify,
)
from waxledger.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the rows it rejects.

    Null and empty texts get the same prediction, as do duplicate rows. If no document is labelled, all rows are kept.
    """
    return filter_by_quality_score(
        docs, fit_quality_classifier(docs, read_quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Rows with a null id or no words are kept without clustering. If several rows share an id, only one is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight sources by downsampling or upsampling, with at most three copies of each document.

    Null counts as its own source. Upsampled documents keep their ids. Texts with no words are dropped.
    """
    return mix_documents(docs, default_mix_config(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids for all rows, including duplicates, and report each as read back. Null text counts as empty."""
    return store_and_verify(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
