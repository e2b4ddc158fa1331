"""Intermediate queries for deriving arrays, first values and features from genre and style rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.functions.aggregates import collect_ordered_list
from waxledger.functions.conventions import style_genre_feature
from waxledger.functions.text import split_part, trim_white_space
from waxledger.operators.ranking import build_value_index
from waxledger.plans import enrichment, tags, tempo
from waxledger.queries.labels import FIRST_TAGS_SQL
from waxledger.queries.sql_terms import trimmed
from waxledger.queries.tempo import PAIR_ESTIMATES_SQL, TAG_PAIRS_SQL
from waxledger.sources.catalog import Catalog
from waxledger.sources.schemas import SOURCE_ORDER_COLUMN


def unioned_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all genre and style rows, preserving duplicates."""
    tables = Catalog(spark, data_dir)
    genres_df = tables["release_genre"].selectExpr(
        "release_id", "'genre' AS kind", "genre AS tag"
    )
    return genres_df.union(
        tables["release_style"].selectExpr("release_id", "'style'", "style")
    )


STACKED_TAGS_SQL = """
SELECT release_id, 'genre' AS kind, genre AS tag FROM release_genre
UNION ALL
SELECT release_id, 'style', style FROM release_style
"""


def style_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each tagged release's styles in source order, preserving duplicates and nulls."""
    styles_df = Catalog(spark, data_dir)["release_style"].filter(
        "release_id IS NOT NULL"
    )
    return (
        styles_df.groupBy("release_id")
        .agg(collect_ordered_list("style", SOURCE_ORDER_COLUMN))
        .toDF("id", "styles")
    )


STYLE_LISTS_SQL = """
SELECT release_id AS id, list(style ORDER BY src_ord) AS styles FROM release_style WHERE id NOT NULL GROUP BY id
"""


def non_null_style_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the style arrays with null elements removed."""
    return style_lists(spark, data_dir).withColumn("styles", F.array_compact("styles"))


NAMED_STYLE_LISTS_SQL = f"SELECT id, list_filter(styles, lambda s: s NOT NULL) AS styles FROM ({STYLE_LISTS_SQL})"


def releases_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edition with its genres, defaulting to an empty array."""
    tables = Catalog(spark, data_dir)
    return enrichment.attach_genres(
        tables["releases"].select("id", "title"), tables["release_genre"]
    )


RELEASES_WITH_GENRES_SQL = """
SELECT id, title,
       coalesce((SELECT list(genre ORDER BY src_ord) FROM release_genre WHERE release_id = id), []) AS genres
FROM releases
"""


def releases_with_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every edition with its styles, defaulting to an empty array."""
    tables = Catalog(spark, data_dir)
    return enrichment.attach_styles(
        tables["releases"].select("id", "title"), tables["release_style"]
    )


RELEASES_WITH_STYLES_SQL = f"""
SELECT id, title, coalesce(styles, []) AS styles FROM releases LEFT JOIN ({STYLE_LISTS_SQL}) USING (id)
"""


def exploded_release_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the style arrays into rows. An untagged release yields one row with a null style."""
    return releases_with_styles(spark, data_dir).select(
        "id", F.explode_outer("styles").alias("style")
    )


RELEASE_STYLE_ROWS_SQL = (
    "SELECT id, style FROM releases LEFT JOIN release_style ON release_id = id"
)


def first_release_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first style and genre, even if null, for each release with rows in both tables."""
    return tags.first_tags(Catalog(spark, data_dir))


FIRST_RELEASE_TAGS_SQL = FIRST_TAGS_SQL


def release_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each release's feature for label counts. It is null if the first style or genre is null."""
    return tags.first_tags(Catalog(spark, data_dir)).select(
        "release_id", style_genre_feature().alias("feature")
    )


RELEASE_FEATURES_SQL = (
    f"SELECT release_id, style || '|' || genre AS feature FROM ({FIRST_TAGS_SQL})"
)


def feature_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each release's feature on `|` into style and genre, dropping any extra parts."""
    part_cols = (
        split_part("feature", "|", index).alias(name)
        for index, name in enumerate(["style", "genre"])
    )
    return release_features(spark, data_dir).select("release_id", *part_cols)


FEATURE_PARTS_SQL = f"""
SELECT release_id, string_split(feature, '|')[1] AS style, string_split(feature, '|')[2] AS genre
FROM ({RELEASE_FEATURES_SQL})
"""


def trimmed_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column with each style trimmed of Unicode whitespace, as in the tempo table."""
    return Catalog(spark, data_dir)["release_style"].withColumn(
        "trimmed", trim_white_space("style")
    )


TRIMMED_STYLES_SQL = f"SELECT *, {trimmed('style')} AS trimmed FROM release_style"


def genre_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each row's genre as its 1-based index among the sorted distinct genres."""
    genres_df = Catalog(spark, data_dir)["release_genre"]
    codes_df = build_value_index(
        genres_df.filter("genre IS NOT NULL"), "genre", "genre_code", start=1
    )
    return genres_df.join(codes_df, "genre", "left").select(
        "release_id", "genre", "genre_code"
    )


GENRE_CODES_SQL = """
SELECT release_id, genre,
       if(genre IS NULL, NULL, dense_rank() OVER (ORDER BY genre NULLS LAST))::INTEGER AS genre_code
FROM release_genre
"""


def mean_pair_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the estimates for each (genre, style) pair used by a release."""
    tables = Catalog(spark, data_dir)
    used_pairs_df = (
        tempo.tag_pairs(tables["release_genre"], tables["release_style"])
        .drop("release_id")
        .distinct()
    )
    return tempo.average_estimates_by_pair(tables["style_attributes"]).join(
        used_pairs_df, ["genre", "style"]
    )


MEAN_PAIR_ESTIMATES_SQL = f"""
SELECT genre, style, tempo AS bpm, natural_share AS natural_sound_pct
FROM ({PAIR_ESTIMATES_SQL}) SEMI JOIN ({TAG_PAIRS_SQL}) USING (genre, style)
"""
