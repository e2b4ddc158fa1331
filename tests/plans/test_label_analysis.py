"""Test the output tables that the label analysis derives from a fact table."""

from tests.support import collect_sorted, write_catalog
from waxledger.plans.facts import write_release_facts
from waxledger.plans.label_analysis import analyse_labels


def test_profiles_and_artist_counts_preserve_nulls_and_deduplicate(spark, tmp_path):
    label_rows = [
        (1, "Small"),
        (1, "Big"),
        (1, "Big"),
        (2, None),
        (2, "Big"),
        (3, "Not On Label"),
        (None, "Big"),
    ]
    tables = {
        "releases": [(release_id, None, None, None, 0) for release_id in (1, 2, 2, 3)],
        "release_artist": [
            (1, 7),
            (1, 7),
            (1, None),
            (2, 8),
            (2, 7),
            (3, 9),
            (None, 9),
        ],
        "release_style": [(2, 1, "Dub"), (1, 1, None), (3, 2, "Ska"), (4, 3, "Ska")],
        "release_genre": [
            (release_id, release_id, "Reggae") for release_id in (1, 2, 3)
        ],
        "release_label": [(ordinal, *row) for ordinal, row in enumerate(label_rows)],
    }
    write_release_facts(spark, write_catalog(tmp_path / "raw", tables), str(tmp_path))
    outputs = analyse_labels(
        spark, str(tmp_path / "release_facts.parquet"), str(tmp_path), small=1
    )
    assert collect_sorted(outputs["release_profiles"]) == [
        (1, None, "Reggae", "Big", [None, 7]),
        (2, "Ska", "Reggae", "Big", [7, 8]),
    ]
    assert collect_sorted(outputs["artists_per_style_genre"]) == [
        (None, "Reggae", 2, 1),
        ("Ska", "Reggae", 2, 2),
    ]
    assert collect_sorted(outputs["label_style_genre_counts"], "style", "count") == [
        (None, 1),
        ("Ska", 1),
    ]
    assert collect_sorted(outputs["label_clusters"], "label_name") == [("Big",)]
