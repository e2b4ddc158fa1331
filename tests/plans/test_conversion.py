"""Test CSV-to-Parquet conversion of a folder. All input files, including the malformed ones, are synthetic."""

import pytest

from tests.support import collect_sorted
from waxledger.plans.conversion import build_from_csv, conversion_report, convert_folder

DELIVERY_FILES = {
    "releases.csv": "master_id,id,title\n0,1,Old\n9,2,Second\n0,1,New\n0,n/a,Nameless\n",
    "release_artist.csv": "release_id,artist_id\n1,7\n1,7\n2,\n",
    "release_genre.csv": "release_id,genre\n1,Rock\n2,Jazz\n1,Blues\n",
    "release_track.csv": "release_id,duration\n1,1:00\n1,0:30\n",
    "release_style.csv": 'release_id,style\n1,Punk\n1,12" Mix\n',
    "release_image.csv": "release_id,width\n",
    "old/releases.csv": "id\n3\n",
    "notes.CSV": "a\n1\n",
    "readme.txt": "Hello",
}


@pytest.fixture
def csv_folder(tmp_path):
    for name, text in DELIVERY_FILES.items():
        (tmp_path / "csv" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "csv" / name).write_text(text)
    return tmp_path / "csv"


def test_failed_file_is_reported_and_writes_no_table(spark, csv_folder, tmp_path):
    output_dir = tmp_path / "new" / "tables"
    report_df = conversion_report(
        spark, convert_folder(spark, str(csv_folder), str(output_dir))
    )
    assert collect_sorted(report_df) == [
        ("release_artist", "ok", 3, 2, None),
        ("release_genre", "ok", 3, 2, None),
        ("release_image", "ok", 0, 2, None),
        ("release_style", "failed", None, None, "a quote is stray or never closed"),
        ("release_track", "ok", 2, 2, None),
        ("releases", "ok", 4, 3, None),
    ]
    row_counts = {
        path.stem: spark.read.parquet(str(path)).count()
        for path in output_dir.iterdir()
    }
    assert row_counts == dict(
        collect_sorted(report_df.filter("status = 'ok'"), "table_name", "row_count")
    )


def test_folder_without_csv_files_returns_empty_report(spark, tmp_path):
    assert conversion_report(
        spark, convert_folder(spark, str(tmp_path), str(tmp_path / "out"))
    ).isEmpty()
    assert (tmp_path / "out").is_dir()


def test_build_from_csv_uses_only_current_delivery_files(spark, csv_folder, tmp_path):
    _, outputs = build_from_csv(spark, str(csv_folder), str(tmp_path / "out"))
    assert collect_sorted(outputs["enrich_releases"].rows, "id", "title") == [
        (1, "New"),
        (1, "New"),
        (2, "Second"),
    ]
    assert collect_sorted(outputs["artist_rollup"].rows) == [
        (None, ["Jazz"], [], [], None, None, 0.0, 1),
        (7, ["Rock", "Blues"] * 2, [], [], 90.0, 90.0, 180.0, 2),
    ]

    (csv_folder / "release_genre.csv").write_text("release_id,genre\n1,Rock,surplus\n")
    (csv_folder / "release_track.csv").write_text("release_id,duration\n2,2:00\n")
    _, outputs = build_from_csv(spark, str(csv_folder), str(tmp_path / "out"))
    assert collect_sorted(
        outputs["artist_rollup"].rows, "artist_id", "genres", "duration_sum"
    ) == [(None, [], 120), (7, [], 0)]


def test_converts_csv_files_with_special_characters_in_names(spark, tmp_path):
    names = [".dot", "_under", "a:b", "odd [name]* 100%"]
    for name in names:
        (tmp_path / f"{name}.csv").write_text('a,b\n1,"x\ny"\n')
    assert convert_folder(spark, str(tmp_path), str(tmp_path / "out")) == [
        (name, "ok", 1, 2, None) for name in names
    ]
