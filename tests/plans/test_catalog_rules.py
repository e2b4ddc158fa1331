"""Test the catalog's business rules on inputs small enough to verify by hand."""

import pytest

from tests.support import assert_matches_sql, catalog, make_df, collect_sorted
from waxledger.functions.conventions import is_lead_credit
from waxledger.plans import enrichment, facts, labels, rollup, tempo, tracks, videos
from waxledger.plans.editions import dedup_releases
from waxledger.queries.build import ARTIST_ROLLUP_SQL
from waxledger.sources.catalog import Catalog


def test_dedup_keeps_edition_with_lexicographically_first_release_date(spark):
    rows = [
        (1, 0, "1999"),
        (2, 0, "1999"),
        (3, 7, "1990-05-01"),
        (4, 7, "1990"),
        (5, 8, "1980"),
        (6, 8, None),
    ]
    rows += [(7, None, "1970"), (9, 9, "2000"), (8, 9, "2000")]
    deduped_df = dedup_releases(
        make_df(spark, rows, "id bigint, master_id bigint, released string")
    )
    assert collect_sorted(deduped_df, "id") == [(1,), (2,), (4,), (6,), (8,)]
    assert collect_sorted(dedup_releases(deduped_df)) == collect_sorted(deduped_df)


def test_enriched_releases_have_one_to_three_credits_and_ordered_tags(spark):
    tables = catalog(
        spark,
        releases=[(key, None, None, None, 0) for key in range(1, 5)],
        release_artist=[(2, None), (3, 7), (3, 7), (3, 194), *[(4, 7)] * 4],
        release_genre=[(9, 2, "b"), (1, 2, "b"), (5, 2, "a"), (3, 2, None)],
    )
    assert collect_sorted(
        enrichment.enrich_releases(tables),
        "id",
        "artist_id",
        "artists_in_album",
        "genres",
    ) == [
        (2, None, 1, ["b", None, "a", "b"]),
        (3, 7, 3, []),
        (3, 7, 3, []),
        (3, 194, 3, []),
    ]


def test_track_durations_are_parsed_or_rejected_with_reason(spark):
    valid = {"3:45": 225, " 4 : 05 ": 245, "2:75": 195, "0:00": 0, "3:\xa045\n": 225}
    valid["153722867280912930:07"] = 2**63 - 1
    invalid = dict.fromkeys([None, "", "\u3000"], "missing") | dict.fromkeys(
        ["245", ":30", "-1:00"], "malformed"
    )
    invalid |= dict.fromkeys(["۳:۴۵", "３:４５", "٣:٤٥"], "foreign_digits")
    invalid |= {
        "1:02:03": "hours",
        "153722867280912930:08": "too_large",
        "1:" + "9" * 20: "too_large",
    }
    durations = [*valid, *invalid]
    tracks_df = catalog(
        spark,
        release_track=[
            (1, track_no, None, text) for track_no, text in enumerate(durations)
        ],
    )["release_track"]
    parsed = collect_sorted(
        tracks.parse_track_durations(tracks_df), "track_no", "duration_seconds"
    )
    assert {durations[track_no]: seconds for track_no, seconds in parsed} == valid
    assert (
        dict(collect_sorted(tracks.rejected_tracks(tracks_df), "duration", "reason"))
        == invalid
    )


@pytest.mark.parametrize("page_bits", [0, 3, 62])
def test_rollup_is_independent_of_page_size(spark, awkward_dir, page_bits):
    detailed_df = enrichment.detailed_releases(Catalog(spark, awkward_dir))
    assert_matches_sql(
        rollup.artist_rollup(detailed_df, page_bits), awkward_dir, ARTIST_ROLLUP_SQL
    )


def test_rollup_of_hot_artist_key_is_complete_and_ordered(spark):
    array_exprs = (f"array(string(id), NULL) AS {name}" for name in rollup.LIST_COLUMNS)
    detailed_df = spark.range(200_001).selectExpr(
        "id", "194 AS artist_id", "double(id) total_duration_seconds", *array_exprs
    )
    artist_row = rollup.artist_rollup(detailed_df).first()
    assert artist_row.styles == [str(key) for key in range(200_001)]
    assert (artist_row.duration_median, artist_row.album_master_count) == (
        100_000,
        200_001,
    )


def test_release_facts_are_cartesian_product_of_child_rows(spark):
    tables = catalog(
        spark,
        releases=[(key, None, None, None, 0) for key in (1, 2)],
        release_style=[(ordinal, 1, "Punk") for ordinal in range(30)],
        release_genre=[(1, 1, "Rock"), (2, 1, None), (3, 2, "Rock")],
        release_artist=[(1, artist_id) for artist_id in range(20_000)] + [(2, 7)],
        release_label=[(1, 1, "A"), (2, 1, "A"), (3, 2, "A")],
    )
    assert collect_sorted(
        facts.release_facts(tables).groupBy("release_id").count()
    ) == [(1, 30 * 2 * 20_000 * 2)]


def test_album_keywords_match_as_literal_substrings(spark):
    descriptions = ["LP", '12"', "Mini-Album", "Self-Help", '7"', "L.P.", "ＬＰ", None]
    tables = catalog(
        spark,
        release_format=[(key, None, text) for key, text in enumerate(descriptions)] * 2,
    )
    assert collect_sorted(facts.get_album_ids(tables["release_format"])) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_lead_credit_requires_non_placeholder_main_artist_in_first_position(spark):
    rows = [
        (1, 1, 0, 1),
        (1, 2, 1, 1),
        (1, 3, 0, 2),
        (1, 194, 0, 1),
        (1, None, 0, 1),
        (1, 4, None, 1),
    ]
    credits_df = catalog(spark, release_artist=[*rows, (None, 5, 0, 1)])[
        "release_artist"
    ]
    assert collect_sorted(credits_df.filter(is_lead_credit()), "artist_id") == [
        (1,),
        (5,),
    ]
    assert collect_sorted(
        credits_df.filter(is_lead_credit(placeholder=1)), "artist_id"
    ) == [(5,), (194,)]


def test_established_labels_require_eleven_releases_and_exclude_placeholders(spark):
    release_counts = {
        "Ten": 10,
        "Eleven": 11,
        "Not On Label (x)": 11,
        "not on label": 11,
        None: 11,
    }
    rows = [
        (key, name, "s", "g", 1, 1, 1)
        for name, count in release_counts.items()
        for key in range(count)
    ] * 2
    tag_schema = "style string, genre string, style_ord bigint, genre_ord bigint, label_ord bigint"
    facts_df = make_df(
        spark, rows, f"release_id bigint, label_name string, {tag_schema}"
    )
    names_df = labels.get_established_label_names(
        labels.build_label_entries_from_facts(facts_df)
    )
    assert collect_sorted(names_df) == [("Eleven",), ("not on label",)]
    names_df = labels.get_established_label_names(
        labels.build_label_entries_from_facts(facts_df, no_label_prefix="not"), small=9
    )
    assert collect_sorted(names_df) == [("Eleven",), ("Not On Label (x)",), ("Ten",)]


def test_videos_match_tracks_by_title_and_duration(spark):
    track_rows = [
        (1, 1, "Blue", "3:00"),
        (1, 2, "Blue\u00a0 TRAIN", "3:00"),
        (1, None, "Blue", "9:00"),
        (1, 4, " ", None),
    ]
    video_cases = [
        (180, "The blue train (live)"),
        (500, "blue train"),
        (-1, "Blue"),
        (180, "Blues"),
        (180, None),
    ]
    video_rows = [
        (ordinal, 1, seconds, title)
        for ordinal, (seconds, title) in enumerate(video_cases)
    ] + [(5, None, 180, "Blue")]
    tables = catalog(
        spark,
        release_track=[*track_rows * 2, (None, 1, "Blue", "3:00")],
        release_video=video_rows,
    )
    matches_df = videos.match_videos(tables["release_video"], tables["release_track"])
    assert collect_sorted(matches_df, "src_ord", "track_no", "gap_seconds") == [
        (0, 2, 0),
        (1, None, 40),
        (2, 1, None),
        *((ordinal, None, None) for ordinal in (3, 4, 5)),
    ]


def test_label_counts_from_ordered_fact_table_match_raw_tables(spark, awkward_dir):
    tables = Catalog(spark, awkward_dir)
    entries = labels.build_label_entries_from_facts(
        facts.release_facts(tables, with_order=True)
    )
    assert collect_sorted(labels.style_genre_counts(entries)) == collect_sorted(
        labels.build_label_counts(tables)
    )


def test_style_keys_are_split_into_genre_then_style(spark):
    tables = catalog(
        spark,
        style_attributes=[
            ("Rock |\tPunk\xa0",),
            ("Rock",),
            ("a|b|c",),
            ("|",),
            (None,),
        ],
    )
    assert collect_sorted(
        tempo.tidy_style_attributes(tables["style_attributes"]),
        "genre",
        "style",
        "genre_code",
    ) == [
        (None, None, None),
        ("", "", 1),
        ("Rock", None, 2),
        ("Rock", "Punk", 2),
        ("a", "b", 3),
    ]
