"""Reports on styles, genres and artists."""

from pyspark.sql import DataFrame, SparkSession

from waxledger.plans import reports
from waxledger.queries.build import RELEASE_DURATIONS_SQL
from waxledger.queries.editions import DEDUP_RELEASES_SQL, KEPT_IDS_SQL
from waxledger.queries.sql_terms import (
    IS_ALBUM_FORMAT,
    IS_LEAD_CREDIT,
    IS_MAIN_CREDIT,
    YEAR,
)
from waxledger.sources.catalog import Catalog

KEPT_YEARS_SQL = f"SELECT id AS release_id, {YEAR} AS year FROM ({DEDUP_RELEASES_SQL}) WHERE year IS NOT NULL"

KEPT_STYLES_SQL = f"""
SELECT DISTINCT release_id, style FROM release_style JOIN ({KEPT_IDS_SQL}) USING (release_id)
WHERE style IS NOT NULL
"""


def style_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release count and share per style and year, with prior-year and rolling five-year counts."""
    tables = Catalog(spark, data_dir)
    return reports.style_year_trends(tables["releases"], tables["release_style"])


STYLE_YEAR_TRENDS_SQL = f"""
WITH tagged AS (SELECT * FROM ({KEPT_STYLES_SQL}) JOIN ({KEPT_YEARS_SQL}) USING (release_id)),
counts AS (SELECT style, year, count(*) AS release_count FROM tagged GROUP BY ALL)
SELECT *,
       release_count / (SELECT count(DISTINCT release_id) FROM tagged t WHERE t.year = c.year) AS year_share,
       (SELECT count(*) FROM tagged t WHERE t.style = c.style AND t.year = c.year - 1) AS previous_count,
       (SELECT count(*) FROM tagged t WHERE t.style = c.style AND t.year BETWEEN c.year - 4 AND c.year)
           AS five_year_count
FROM counts c
"""


def style_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, lift and Jaccard similarity for pairs of styles."""
    tables = Catalog(spark, data_dir)
    return reports.style_cooccurrence(tables["releases"], tables["release_style"])


STYLE_COOCCURRENCE_SQL = f"""
WITH tagged AS (SELECT *, count(*) OVER (PARTITION BY style) AS uses FROM ({KEPT_STYLES_SQL})),
pairs AS (
    SELECT a.style AS style_a, b.style AS style_b, count(*) AS together, a.uses AS count_a, b.uses AS count_b
    FROM tagged a JOIN tagged b ON a.release_id = b.release_id AND a.style < b.style
    GROUP BY ALL
)
SELECT *, together * (SELECT count(DISTINCT release_id) FROM tagged) / (count_a * count_b) AS lift,
       together / (count_a + count_b - together) AS jaccard
FROM pairs
"""


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated releases by country, genre and decade, including all subtotals."""
    tables = Catalog(spark, data_dir)
    return reports.catalog_cube(tables["releases"], tables["release_genre"])


CATALOG_CUBE_SQL = f"""
SELECT grouping(country, genre, decade)::INTEGER AS level, country, genre, decade,
       count(DISTINCT id) AS release_count
FROM (SELECT *, {YEAR} // 10 * 10 AS decade FROM ({DEDUP_RELEASES_SQL}))
LEFT JOIN release_genre ON release_id = id
GROUP BY CUBE (country, genre, decade)
HAVING count(*) > 0
"""


def top_artists_per_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lead artists by release count for each style."""
    return reports.top_artists_per_style(Catalog(spark, data_dir))


TOP_ARTISTS_PER_STYLE_SQL = f"""
SELECT style, (row_number() OVER (PARTITION BY style ORDER BY release_count DESC, artist_id))::INTEGER AS rank,
       artist_id, name AS artist_name, release_count
FROM (
    SELECT style, artist_id, count(DISTINCT release_id) AS release_count
    FROM ({KEPT_STYLES_SQL}) JOIN release_artist USING (release_id)
    WHERE {IS_LEAD_CREDIT}
    GROUP BY ALL
)
LEFT JOIN artist ON id = artist_id
QUALIFY rank <= 10
"""


def duration_by_genre_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics, including exact quantiles, for album and non-album releases in each genre."""
    return reports.duration_by_genre_format(Catalog(spark, data_dir))


DURATION_BY_GENRE_FORMAT_SQL = f"""
SELECT genre, albums.release_id IS NOT NULL AS is_album, count(*) AS release_count,
       avg(total_duration_seconds) AS mean_seconds,
       quantile_cont(total_duration_seconds, 0.5) AS median_seconds,
       quantile_cont(total_duration_seconds, 0.9) AS p90_seconds
FROM ({RELEASE_DURATIONS_SQL})
JOIN (SELECT DISTINCT release_id, genre FROM release_genre WHERE genre IS NOT NULL) USING (release_id)
LEFT JOIN (SELECT DISTINCT release_id FROM release_format WHERE {IS_ALBUM_FORMAT}) albums USING (release_id)
GROUP BY ALL
"""


def artist_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each main artist's active years, longest streak of consecutive years and longest gap."""
    tables = Catalog(spark, data_dir)
    return reports.artist_careers(tables["releases"], tables["release_artist"])


ARTIST_CAREERS_SQL = f"""
WITH active AS (
    SELECT artist_id, year, count(DISTINCT release_id) AS released,
           year - row_number() OVER career AS run, year - lag(year) OVER career - 1 AS pause
    FROM release_artist JOIN ({KEPT_YEARS_SQL}) USING (release_id)
    WHERE {IS_MAIN_CREDIT}
    GROUP BY artist_id, year
    WINDOW career AS (PARTITION BY artist_id ORDER BY year)
)
SELECT artist_id, sum(released)::BIGINT AS release_count, min(year) AS first_year, max(year) AS last_year,
       count(*)::INTEGER AS active_years, max(run_years)::INTEGER AS longest_run,
       coalesce(max(pause), 0) AS longest_pause
FROM (SELECT *, count(*) OVER (PARTITION BY artist_id, run) AS run_years FROM active)
GROUP BY artist_id
"""
