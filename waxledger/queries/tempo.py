"""Queries for per-style tempo and natural-sound estimates."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import tempo
from waxledger.plans.labels import build_label_counts
from waxledger.queries.labels import LABEL_STYLE_GENRE_COUNTS_SQL
from waxledger.queries.sql_terms import trimmed
from waxledger.sources.catalog import Catalog


def tidy_style_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates with separate, trimmed genre and style columns and a numeric genre code."""
    return tempo.tidy_style_attributes(Catalog(spark, data_dir)["style_attributes"])


TIDY_STYLE_ATTRIBUTES_SQL = f"""
SELECT genre, style,
       CASE WHEN genre IS NOT NULL THEN dense_rank() OVER (ORDER BY genre NULLS LAST) END::INTEGER AS genre_code,
       estimated_bpm, estimated_natural_sound_pct
FROM (
    SELECT *, {trimmed("string_split(style_genre, '|')[1]")} AS genre,
              {trimmed("string_split(style_genre, '|')[2]")} AS style
    FROM style_attributes
)
"""

PAIR_ESTIMATES_SQL = f"""
SELECT genre, style, avg(estimated_bpm) FILTER (isfinite(estimated_bpm)) AS tempo,
       avg(estimated_natural_sound_pct) FILTER (isfinite(estimated_natural_sound_pct)) AS natural_share
FROM ({TIDY_STYLE_ATTRIBUTES_SQL})
GROUP BY genre, style
"""

TAG_PAIRS_SQL = """
SELECT DISTINCT release_id, genre, style
FROM release_genre JOIN release_style USING (release_id)
WHERE genre IS NOT NULL AND style IS NOT NULL
"""


def style_scatter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tempo scatter plot data, faceted by genre in seven columns and coloured by natural-sound percentage."""
    return tempo.scatter_table(Catalog(spark, data_dir)["style_attributes"])


STYLE_SCATTER_TABLE_SQL = f"""
SELECT * EXCLUDE (part), (genre_code - 1) // 7 AS panel_row, (genre_code - 1) % 7 AS panel_column,
       CASE WHEN part IS NULL THEN NULL
            WHEN min(part) OVER () = max(part) OVER () THEN 0.5
            ELSE (part - min(part) OVER ()) / (max(part) OVER () - min(part) OVER ()) END AS colour_value
FROM (
    SELECT *, if(isfinite(estimated_natural_sound_pct), estimated_natural_sound_pct, NULL) AS part
    FROM ({TIDY_STYLE_ATTRIBUTES_SQL})
)
"""


def release_tempo_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each release's tempo and natural-sound percentage from its tags."""
    tables = Catalog(spark, data_dir)
    return tempo.release_tempos(
        tables["release_genre"], tables["release_style"], tables["style_attributes"]
    )


RELEASE_TEMPO_ESTIMATES_SQL = f"""
SELECT release_id, count(*) AS matched_pairs, avg(tempo) AS bpm, avg(natural_share) AS natural_sound_pct
FROM ({TAG_PAIRS_SQL}) JOIN ({PAIR_ESTIMATES_SQL}) USING (genre, style)
GROUP BY release_id
"""


def style_attribute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (genre, style) pairs that are used by releases but have no tempo estimate."""
    tables = Catalog(spark, data_dir)
    return tempo.find_pairs_missing_tempo(
        tables["release_genre"], tables["release_style"], tables["style_attributes"]
    )


STYLE_ATTRIBUTE_GAPS_SQL = f"""
SELECT genre, style, count(*) AS release_count, if(listed.genre IS NULL, 'not_listed', 'no_tempo') AS reason
FROM ({TAG_PAIRS_SQL}) LEFT JOIN ({PAIR_ESTIMATES_SQL}) listed USING (genre, style)
WHERE tempo IS NULL
GROUP BY ALL
"""


def label_sound_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tempo statistics and the mean natural-sound percentage for each established label."""
    tables = Catalog(spark, data_dir)
    return tempo.label_sound_profiles(
        build_label_counts(tables), tables["style_attributes"]
    )


LABEL_SOUND_PROFILES_SQL = f"""
SELECT label_name, count(*) AS release_count, count(tempo) AS tempo_releases,
       avg(tempo) AS mean_bpm, min(tempo) AS min_bpm, max(tempo) AS max_bpm,
       avg(natural_share) AS natural_sound_pct
FROM (SELECT *, unnest(range(count)) FROM ({LABEL_STYLE_GENRE_COUNTS_SQL}))
LEFT JOIN ({PAIR_ESTIMATES_SQL}) USING (genre, style)
GROUP BY label_name
"""
