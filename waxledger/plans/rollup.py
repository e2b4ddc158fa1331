"""Per-artist release aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.functions.aggregates import sum_or_zero

LIST_COLUMNS = ("genres", "styles", "label_name")

# A page covers 2^16 consecutive release ids, which bounds its size regardless of artist skew.
PAGE_BITS = 16


def artist_pages(detailed: DataFrame, page_bits: int = PAGE_BITS) -> DataFrame:
    """Collect each artist's genres, styles, labels and durations into pages of bounded size.

    Within a page, the releases' lists are concatenated in id order, keeping duplicates and dropping nulls.
    The pages of a prolific artist are spread across tasks. Publish this form when a single artist's lists
    would exceed the 2 GB row size limit.
    """
    release = F.struct("id", *LIST_COLUMNS, "total_duration_seconds")
    return (
        detailed.groupBy("artist_id", F.shiftright("id", page_bits).alias("page"))
        .agg(F.sort_array(F.collect_list(release)).alias("releases"))
        .select(
            "artist_id",
            "page",
            *(
                F.array_compact(F.flatten(f"releases.{name}")).alias(name)
                for name in LIST_COLUMNS
            ),
            F.col("releases.total_duration_seconds").alias("durations"),
        )
    )


def artist_statistics(detailed: DataFrame) -> DataFrame:
    """Compute the artist rollup without its list columns, which keeps rows small."""
    return detailed.groupBy("artist_id").agg(
        *_duration_aggregates("total_duration_seconds")
    )


def artist_rollup(detailed: DataFrame, page_bits: int = PAGE_BITS) -> DataFrame:
    """Aggregate genres, styles, labels and duration statistics into one row per `artist_id`, including null.

    Releases are sorted per page, so the final task for an artist only concatenates the sorted
    pages. That step is unavoidable with one output row per artist.
    """
    # Explode back to one row per credit for the statistics. Only the first row of a page holds its lists.
    page_expr = f"IF(place = 0, struct(page, {', '.join(LIST_COLUMNS)}), NULL) AS page"
    credits = artist_pages(detailed, page_bits).selectExpr(
        "artist_id",
        f"inline(transform(durations, (seconds, place) -> struct(seconds AS duration, {page_expr})))",
    )
    return (
        credits.groupBy("artist_id")
        .agg(
            F.sort_array(F.collect_list("page")).alias("pages"),
            *_duration_aggregates("duration"),
        )
        .select(
            "artist_id",
            *(F.flatten(f"pages.{name}").alias(name) for name in LIST_COLUMNS),
            "duration_mean",
            "duration_median",
            "duration_sum",
            "album_master_count",
        )
    )


def _duration_aggregates(duration_column: str) -> list[Column]:
    """Build the duration aggregates. The median is exact: Spark merges counts per distinct value (whole seconds)."""
    return [
        F.avg(duration_column).alias("duration_mean"),
        F.median(duration_column).alias("duration_median"),
        sum_or_zero(duration_column).alias("duration_sum"),
        F.count("*").alias("album_master_count"),
    ]
