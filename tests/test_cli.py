import pytest

from tests.support import assert_matches_sql, collect_sorted
from waxledger.cli import main
from waxledger.plans.facts import FACT_COLUMNS
from waxledger.queries.build import ARTIST_ROLLUP_PAGES_SQL, RELEASE_DURATIONS_SQL
from waxledger.queries.editions import MASTER_EDITIONS_SQL
from waxledger.queries.facts import RELEASE_FACTS_ALL_FILTERS_SQL


def test_convert_exits_with_1_when_a_file_fails(spark, tmp_path, capsys):
    (tmp_path / "good.csv").write_text("a\n1\n")
    assert main(["convert", str(tmp_path), str(tmp_path / "out")]) == 0
    (tmp_path / "bad.csv").write_text("a\n1,2\n")
    assert main(["convert", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "more fields than the header" in capsys.readouterr().out


def test_staged_csv_files_can_be_queried(spark, tmp_path, capsys):
    (tmp_path / "releases.csv").write_text("id,title\n1,Blue Train\n")
    main(["stage", str(tmp_path), str(tmp_path / "catalog")])
    main(["query", "csv_read_releases", str(tmp_path / "catalog")])
    assert "Blue Train" in capsys.readouterr().out


def test_build_writes_paged_artist_rollup(spark, awkward_dir, tmp_path):
    assert main(["build", awkward_dir, str(tmp_path), "--paged-rollup"]) == 0
    output_df = spark.read.parquet(str(tmp_path / "artist_rollup_pages.parquet"))
    assert_matches_sql(output_df, awkward_dir, ARTIST_ROLLUP_PAGES_SQL)


def test_build_rejects_directory_without_tables(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["build", str(tmp_path), str(tmp_path / "out")])
    assert "releases is missing" in capsys.readouterr().err


def test_facts_applies_all_filter_flags(spark, awkward_dir, tmp_path):
    main(
        [
            "facts",
            awkward_dir,
            str(tmp_path / "facts"),
            "--albums-only",
            "--main-artists-only",
            "--remove-outliers",
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "facts/release_facts.parquet"))
    assert_matches_sql(
        output_df.select(*FACT_COLUMNS), awkward_dir, RELEASE_FACTS_ALL_FILTERS_SQL
    )


def test_clusters_from_fact_table_match_clusters_from_raw_tables(
    spark, awkward_dir, tmp_path, capsys
):
    options = [
        "--components",
        "4",
        "--min-cluster-size",
        "2",
        "--small-label-releases",
        "3",
    ]
    main(["facts", awkward_dir, str(tmp_path)])
    main(
        [
            "analyse",
            str(tmp_path / "release_facts.parquet"),
            str(tmp_path / "a"),
            *options,
        ]
    )
    main(["cluster", awkward_dir, str(tmp_path / "b"), *options])
    from_facts, from_raw = (
        collect_sorted(spark.read.parquet(f"{tmp_path}/{run}/label_clusters.parquet"))
        for run in "ab"
    )
    assert from_facts == from_raw != []
    assert "noise_count" in capsys.readouterr().out


def test_analyse_rejects_missing_fact_table_or_ordering_columns(
    spark, tmp_path, capsys
):
    spark.range(1).selectExpr(
        *(f"id AS {name}" for name in FACT_COLUMNS)
    ).write.parquet(str(tmp_path / "unordered"))
    for name, expected_error in [
        ("absent", "is missing"),
        ("unordered", "lacks the columns style_ord"),
    ]:
        with pytest.raises(SystemExit, match="2"):
            main(["analyse", str(tmp_path / name), str(tmp_path / "out")])
        assert expected_error in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("master_editions", MASTER_EDITIONS_SQL),
        ("release_durations", RELEASE_DURATIONS_SQL),
    ],
    ids=["a query that only reads", "a query that writes"],
)
def test_named_query_is_listed_and_writes_output(
    spark, awkward_dir, tmp_path, capsys, name, sql
):
    main(["list"])
    assert name in capsys.readouterr().out
    main(["query", name, awkward_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/{name}.parquet"), awkward_dir, sql
    )
