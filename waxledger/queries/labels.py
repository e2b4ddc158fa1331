"""Queries on established labels and their releases."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import labels
from waxledger.queries.facts import RELEASE_FACTS_SQL
from waxledger.queries.sql_terms import IS_REAL_LABEL
from waxledger.sources.catalog import Catalog

PREVIEW_ROWS = 5

LABEL_SIZES_SQL = f"""
SELECT label_name, count(DISTINCT release_id) AS release_count
FROM ({RELEASE_FACTS_SQL})
WHERE {IS_REAL_LABEL}
GROUP BY label_name
"""

ESTABLISHED_NAMES_SQL = (
    f"SELECT label_name FROM ({LABEL_SIZES_SQL}) WHERE release_count > 10"
)

FIRST_TAGS_SQL = """
SELECT *
FROM (SELECT release_id, first(style ORDER BY src_ord) AS style FROM release_style GROUP BY ALL)
JOIN (SELECT release_id, first(genre ORDER BY src_ord) AS genre FROM release_genre GROUP BY ALL)
USING (release_id)
"""


def established_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows for labels with more than ten releases, excluding "Not On Label" placeholders."""
    return labels.build_established_label_facts(Catalog(spark, data_dir))


ESTABLISHED_LABELS_SQL = (
    f"SELECT * FROM ({RELEASE_FACTS_SQL}) WHERE label_name IN ({ESTABLISHED_NAMES_SQL})"
)


def release_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per release on an established label, with its artists and first style, genre and label."""
    tables = Catalog(spark, data_dir)
    return labels.with_artists(
        labels.build_release_profiles(labels.build_label_entries(tables)),
        tables["release_artist"],
    )


RELEASE_PROFILES_SQL = f"""
WITH first_labels AS (
    SELECT release_id, first(label_name ORDER BY src_ord) AS label_name
    FROM release_label SEMI JOIN ({ESTABLISHED_NAMES_SQL}) USING (label_name)
    GROUP BY release_id
), line_ups AS (
    SELECT release_id, list(artist_id ORDER BY artist_id NULLS FIRST) AS artists
    FROM (SELECT DISTINCT release_id, artist_id FROM ({ESTABLISHED_LABELS_SQL}))
    GROUP BY release_id
)
SELECT release_id, style, genre, label_name, artists
FROM line_ups JOIN first_labels USING (release_id) JOIN ({FIRST_TAGS_SQL}) USING (release_id)
"""


def release_profiles_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five release profiles with the lowest ids."""
    tables = Catalog(spark, data_dir)
    preview = (
        labels.build_release_profiles(labels.build_label_entries(tables))
        .orderBy("release_id")
        .limit(PREVIEW_ROWS)
    )
    return labels.with_artists(preview, tables["release_artist"])


RELEASE_PROFILES_PREVIEW_SQL = (
    f"SELECT * FROM ({RELEASE_PROFILES_SQL}) ORDER BY release_id LIMIT 5"
)


def artists_per_style_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank style and genre pairs by distinct artist count."""
    tables = Catalog(spark, data_dir)
    profiles = labels.build_release_profiles(labels.build_label_entries(tables))
    return labels.artists_per_style_genre(profiles, tables["release_artist"])


ARTISTS_PER_STYLE_GENRE_SQL = f"""
SELECT style, genre, count(*) AS artist_count,
       row_number() OVER (ORDER BY count(*) DESC, style NULLS FIRST, genre NULLS FIRST) AS sort_position
FROM (SELECT DISTINCT style, genre, unnest(artists) FROM ({RELEASE_PROFILES_SQL}))
GROUP BY style, genre
"""


def label_style_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count releases per established label, style and genre, ranked by descending count."""
    return labels.rank_counts(labels.build_label_counts(Catalog(spark, data_dir)))


LABEL_STYLE_GENRE_COUNTS_SQL = f"""
SELECT label_name, style, genre, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, label_name, style NULLS FIRST, genre NULLS FIRST)
           AS sort_position
FROM ({RELEASE_PROFILES_SQL})
GROUP BY label_name, style, genre
"""


def label_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of release counts per label, to help assess the ten-release threshold."""
    return labels.size_distribution(
        labels.build_label_entries(Catalog(spark, data_dir))
    )


LABEL_SIZE_DISTRIBUTION_SQL = f"""
SELECT release_count, count(*) AS label_count,
       sum(count(*)) OVER (ORDER BY release_count) / sum(count(*)) OVER () AS cumulative_share,
       release_count > 10 AS established
FROM ({LABEL_SIZES_SQL})
GROUP BY release_count
"""


def label_style_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute style and genre diversity metrics for each established label."""
    return labels.style_diversity(labels.build_label_counts(Catalog(spark, data_dir)))


LABEL_STYLE_DIVERSITY_SQL = f"""
SELECT label_name, sum(count)::BIGINT AS release_count, count(*) AS pair_count,
       exp(-sum(part * ln(part))) AS effective_pairs,
       first(style ORDER BY sort_position) AS top_style, first(genre ORDER BY sort_position) AS top_genre,
       max(part) AS top_share
FROM (SELECT *, count / sum(count) OVER (PARTITION BY label_name) AS part FROM ({LABEL_STYLE_GENRE_COUNTS_SQL}))
GROUP BY label_name
"""
