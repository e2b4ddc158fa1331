"""Test approximate queries against exact counts and ranks."""

from bisect import bisect_left, bisect_right

from tests.support import collect_sorted, fetch_sql_rows
from waxledger.plans.estimates import estimate_artist_reach, artist_sketches
from waxledger.queries import estimates
from waxledger.queries.facts import ARTIST_TAG_ROWS_SQL, RELEASE_FACTS_SQL
from waxledger.queries.sql_terms import YEAR
from waxledger.queries.tracks import PARSE_TRACK_DURATIONS_SQL
from waxledger.sources.catalog import Catalog


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def is_within_rank_error(
    value: int, sorted_values: list[int], quantile: float, relative_error: float
) -> bool:
    """Return whether `value` occurs in `sorted_values` at a rank within `relative_error` of `quantile`."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_artists_per_style_genre(spark, data_dir):
    counts_sql = f"SELECT style, genre, count(*), count(DISTINCT artist_id) FROM ({RELEASE_FACTS_SQL}) GROUP BY ALL"
    exact = fetch_sql_rows(data_dir, f"{counts_sql} ORDER BY ALL NULLS FIRST")
    approx = collect_sorted(estimates.approx_artists_per_style_genre(spark, data_dir))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        is_within_tolerance(row[3], exact_row[3])
        for row, exact_row in zip(approx, exact)
    )


def test_artist_reach(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""
        SELECT DISTINCT genre, {YEAR} AS year, count(DISTINCT artist_id) OVER (PARTITION BY genre, {YEAR}),
               count(DISTINCT artist_id) OVER (PARTITION BY genre ORDER BY {YEAR})
        FROM release_genre JOIN release_artist USING (release_id) JOIN releases ON id = release_id
        WHERE artist_id <> 194 AND genre IS NOT NULL AND {YEAR} IS NOT NULL
        ORDER BY ALL
        """,
    )
    approx = collect_sorted(estimates.approx_artist_reach(spark, data_dir))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    assert all(
        is_within_tolerance(row[2], exact_row[2])
        and is_within_tolerance(row[3], exact_row[3])
        for row, exact_row in zip(approx, exact)
    )


def test_merged_sketches_of_overlapping_batches_match_full_dataset(spark, awkward_dir):
    tables = Catalog(spark, awkward_dir)

    def build_sketches(condition: str):
        return artist_sketches(
            tables["releases"].filter(condition),
            tables["release_genre"],
            tables["release_artist"],
        )

    merged_df = estimate_artist_reach(
        build_sketches("id < 150").union(build_sketches("id > 100"))
    )
    assert collect_sorted(merged_df) == collect_sorted(
        estimate_artist_reach(build_sketches("true"))
    )


def test_outlier_thresholds(spark, data_dir):
    counts = sorted(count for _, count in fetch_sql_rows(data_dir, ARTIST_TAG_ROWS_SQL))
    approx = collect_sorted(estimates.approx_outlier_thresholds(spark, data_dir))
    assert [row[:2] for row in approx] == [
        (quantile, len(counts)) for quantile in (0.5, 0.9, 0.95, 0.99) if counts
    ]
    assert all(
        is_within_rank_error(threshold, counts, quantile, 0.001)
        for quantile, _, threshold in approx
    )


def test_track_length_quantiles(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        f"""
        SELECT style, list(duration_seconds ORDER BY duration_seconds)
        FROM ({PARSE_TRACK_DURATIONS_SQL})
        JOIN (SELECT DISTINCT release_id, style FROM release_style WHERE style IS NOT NULL) USING (release_id)
        GROUP BY style ORDER BY style
        """,
    )
    approx = collect_sorted(estimates.approx_track_length_quantiles(spark, data_dir))
    assert [row[:2] for row in approx] == [
        (style, len(durations)) for style, durations in exact
    ]
    for (_, _, *values), (_, durations) in zip(approx, exact):
        assert all(
            is_within_rank_error(value, durations, quantile, 0.01)
            for value, quantile in zip(values, (0.1, 0.5, 0.9))
        )
