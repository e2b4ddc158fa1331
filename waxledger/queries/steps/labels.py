"""Intermediate queries for building label vectors from label entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_real_label
from waxledger.operators.ranking import with_row_numbers
from waxledger.plans import labels
from waxledger.plans.label_vectors import build_label_matrix
from waxledger.queries.label_vectors import LABEL_UNIT_VECTORS_SQL
from waxledger.queries.labels import LABEL_SIZES_SQL
from waxledger.queries.sql_terms import IS_REAL_LABEL
from waxledger.sources.catalog import Catalog


def real_label_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag entries that refer to a real label. The flag is null if the label name is null."""
    return Catalog(spark, data_dir)["release_label"].withColumn(
        "is_real", is_real_label()
    )


REAL_LABEL_FLAGS_SQL = f"SELECT *, {IS_REAL_LABEL} AS is_real FROM release_label"


def real_label_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label entries that refer to a real label."""
    return Catalog(spark, data_dir)["release_label"].filter(is_real_label())


REAL_LABEL_ENTRIES_SQL = f"SELECT * FROM release_label WHERE {IS_REAL_LABEL}"


def distinct_label_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (release_id, label_name) pairs."""
    return (
        Catalog(spark, data_dir)["release_label"]
        .select("release_id", "label_name")
        .distinct()
    )


DISTINCT_LABEL_ENTRIES_SQL = "SELECT DISTINCT release_id, label_name FROM release_label"


def named_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct non-null label names for each release that has label entries."""
    by_release = distinct_label_entries(spark, data_dir).groupBy("release_id")
    return by_release.agg(F.count("label_name").alias("label_count"))


NAMED_LABEL_COUNTS_SQL = """
SELECT release_id, count(DISTINCT label_name) AS label_count FROM release_label GROUP BY release_id
"""


def edition_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label count for every edition, defaulting to 0."""
    release_ids_df = Catalog(spark, data_dir)["releases"].selectExpr("id AS release_id")
    return release_ids_df.join(
        named_label_counts(spark, data_dir), "release_id", "left"
    ).fillna({"label_count": 0})


EDITION_LABEL_COUNTS_SQL = """
SELECT id AS release_id, count(DISTINCT label_name) AS label_count
FROM releases LEFT JOIN release_label entries ON entries.release_id = id
GROUP BY id
"""


def labels_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the real labels in the fact table by descending release count."""
    release_counts_df = labels.count_releases_per_label(
        labels.build_label_entries(Catalog(spark, data_dir))
    )
    return with_row_numbers(
        release_counts_df, [F.desc("release_count"), "label_name"], "sort_position"
    )


LABELS_BY_SIZE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY release_count DESC, label_name) AS sort_position FROM ({LABEL_SIZES_SQL})
"""


def label_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot label counts into one numbered column per feature in the data."""
    wide_df, _ = build_label_matrix(
        labels.build_label_counts(Catalog(spark, data_dir))
    ).wide()
    return wide_df


def label_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sparse count vector for each established label."""
    return build_label_matrix(
        labels.build_label_counts(Catalog(spark, data_dir))
    ).count_vectors()


LABEL_COUNT_VECTORS_SQL = f"""
SELECT label_name, list(feature_index ORDER BY feature_index) AS indices,
       list(count ORDER BY feature_index) AS counts
FROM ({LABEL_UNIT_VECTORS_SQL})
GROUP BY label_name
"""


def label_weight_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each established label's count vector normalized to unit length."""
    return build_label_matrix(
        labels.build_label_counts(Catalog(spark, data_dir))
    ).unit_vectors()


LABEL_WEIGHT_VECTORS_SQL = f"""
SELECT label_name, list(feature_index ORDER BY feature_index) AS indices,
       list(weight ORDER BY feature_index) AS weights
FROM ({LABEL_UNIT_VECTORS_SQL})
GROUP BY label_name
"""
