"""Reports on styles, genres and artists. Releases are deduplicated, so reissues are not counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waxledger.functions.conventions import is_lead_credit, release_year
from waxledger.operators.joins import lookup_join
from waxledger.operators.overlaps import memberships, compute_set_overlaps
from waxledger.operators.quantiles import histogram, interpolated_quantile
from waxledger.operators.ranking import top_per_key
from waxledger.plans.editions import dedup_releases, get_deduplicated_release_ids
from waxledger.plans.enrichment import get_enriched_ids, release_durations
from waxledger.plans.facts import get_album_ids
from waxledger.plans.tags import distinct_tags, main_artists
from waxledger.sources.catalog import Tables


def get_release_years(releases: DataFrame) -> DataFrame:
    """Return `release_id` and `year` for releases with a non-null year."""
    return (
        releases.select("id", release_year())
        .toDF("release_id", "year")
        .filter("year IS NOT NULL")
    )


def style_year_trends(
    releases: DataFrame, styles: DataFrame, trailing_years: int = 5
) -> DataFrame:
    """Count releases per style and year, with the share of the yearly total, prior-year count and rolling total."""
    style_years = distinct_tags(styles, "style").join(
        get_release_years(dedup_releases(releases)), "release_id"
    )
    year_totals = style_years.groupBy("year").agg(
        F.count_distinct("release_id").alias("year_total")
    )
    counts = style_years.groupBy("style", "year").agg(
        F.count("*").alias("release_count")
    )
    style_window = Window.partitionBy("style").orderBy("year")
    release_total = F.sum("release_count")
    return counts.join(year_totals, "year").select(
        "style",
        "year",
        "release_count",
        (F.col("release_count") / F.col("year_total")).alias("year_share"),
        F.coalesce(
            release_total.over(style_window.rangeBetween(-1, -1)), F.lit(0)
        ).alias("previous_count"),
        release_total.over(style_window.rangeBetween(1 - trailing_years, 0)).alias(
            "five_year_count"
        ),
    )


def style_cooccurrence(releases: DataFrame, styles: DataFrame) -> DataFrame:
    """Compute co-occurrence counts, lift and Jaccard similarity for pairs of styles tagged on the same release."""
    release_styles = styles.join(
        get_deduplicated_release_ids(releases), "release_id", "left_semi"
    )
    style_memberships = memberships(release_styles, owner="style", element="release_id")
    release_total = style_memberships.agg(F.count_distinct("element")).scalar()
    return (
        compute_set_overlaps(style_memberships)
        .toDF("style_a", "style_b", "together", "count_a", "count_b")
        .withColumns(
            {
                "lift": F.expr("together / count_a / count_b") * release_total,
                "jaccard": F.expr("together / (count_a + count_b - together)"),
            }
        )
    )


def catalog_cube(releases: DataFrame, genres: DataFrame) -> DataFrame:
    """Build a cube of release counts by country, genre and decade. `level` is a bitmask of rolled-up dimensions.

    A release has one country and decade but many genres. It is counted once per genre and once in an
    all-genres row, so every subtotal is a sum over a small pre-aggregated table and needs no distinct count.
    """
    genre_sets = genres.groupBy("release_id").agg(
        F.expr("collect_set(struct(genre, 0 AS omitted)) AS genres")
    )
    no_genre_expr = "array(struct(string(NULL) AS genre, 0 AS omitted))"
    all_genres_expr = "struct(string(NULL) AS genre, 1 AS omitted)"
    base_counts = (
        dedup_releases(releases)
        .select(
            F.col("id").alias("release_id"), "country", release_year().alias("year")
        )
        .join(genre_sets, "release_id", "left")
        .selectExpr(
            "country",
            "year - year % 10 AS decade",
            f"inline(array_append(coalesce(genres, {no_genre_expr}), {all_genres_expr}))",
        )
        .groupBy("omitted", "genre", "country", "decade")
        .count()
    )
    grouping_sets = [
        ["omitted", "genre", *dims]
        for dims in ([], ["country"], ["decade"], ["country", "decade"])
    ]
    return (
        base_counts.groupingSets(grouping_sets, "omitted", "genre", "country", "decade")
        .agg(
            F.expr("4 * grouping(country) + grouping(decade) AS level"),
            F.sum("count").alias("release_count"),
        )
        .selectExpr(
            "int(level + 2 * omitted) AS level",
            "country",
            "genre",
            "decade",
            "release_count",
        )
    )


def top_artists_per_style(tables: Tables, limit: int = 10) -> DataFrame:
    """Return the top `limit` lead artists in each style by release count."""
    lead_artists = distinct_tags(
        tables["release_artist"].filter(is_lead_credit()), "artist_id"
    )
    styles = distinct_tags(tables["release_style"], "style").join(
        get_deduplicated_release_ids(tables["releases"]), "release_id"
    )
    counts = (
        lookup_join(lead_artists, styles, "release_id")
        .groupBy("style", "artist_id")
        .count()
    )
    top_artists = top_per_key(counts, ["style"], [F.desc("count"), "artist_id"], limit)
    with_names = top_artists.join(
        tables["artist"].selectExpr("id AS artist_id", "name"), "artist_id", "left"
    )
    return with_names.selectExpr(
        "style", "rank", "artist_id", "name AS artist_name", "count AS release_count"
    )


def duration_by_genre_format(tables: Tables) -> DataFrame:
    """Compute the mean and exact quantiles of release duration per genre, for albums and non-albums."""
    albums = get_album_ids(tables["release_format"]).selectExpr(
        "release_id", "true AS is_album"
    )
    durations = (
        release_durations(get_enriched_ids(tables), tables["release_track"])
        .join(albums, "release_id", "left")
        .join(distinct_tags(tables["release_genre"], "genre"), "release_id")
        .selectExpr(
            "genre",
            "is_album IS NOT NULL AS is_album",
            "total_duration_seconds AS seconds",
        )
    )
    group_keys = ["genre", "is_album"]
    return (
        histogram(durations, "seconds", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("release_count"),
            F.expr("sum(seconds * frequency) / sum(frequency) AS mean_seconds"),
            interpolated_quantile("seconds", 0.5).alias("median_seconds"),
            interpolated_quantile("seconds", 0.9).alias("p90_seconds"),
        )
    )


def artist_careers(releases: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute each main artist's active years, longest streak of consecutive years and longest gap.

    Releases are pre-aggregated by year, so each window partition has at most one row per calendar year.
    """
    artist_years = main_artists(credits).join(
        get_release_years(dedup_releases(releases)), "release_id"
    )
    yearly_counts = artist_years.groupBy("artist_id", "year").count()
    artist_window = Window.partitionBy("artist_id").orderBy("year")
    year = F.col("year")
    run_start = F.max(F.when(F.expr("pause IS DISTINCT FROM 0"), year)).over(
        artist_window
    )
    return (
        yearly_counts.withColumn("pause", year - F.lag(year).over(artist_window) - 1)
        .withColumn("run", year - run_start + 1)
        .groupBy("artist_id")
        .agg(
            F.sum("count").alias("release_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.count("*").cast("int").alias("active_years"),
            F.max("run").alias("longest_run"),
            F.coalesce(F.max("pause"), F.lit(0)).alias("longest_pause"),
        )
    )
