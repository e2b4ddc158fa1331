"""Test reading CSV files from disk. The malformed records are synthetic test data."""

import random
from datetime import UTC, datetime

import pytest

from tests.support import collect_sorted
from waxledger.sources.csv_files import CsvFileError, read_folder, read_records
from waxledger.sources.csv_records import find_malformed_records, parse_catalog_tables
from waxledger.sources.csv_tables import read_csv
from waxledger.sources.lines import read_lines


@pytest.fixture
def csv_file(tmp_path):
    def write(text: str, name: str = "table.csv") -> str:
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "breaks",
    [[], ['"a\nb"', '"\n\n"', '"x\r\n""y"",\n1,2"', '"' + "long\n" * 300 + '"']],
)
def test_records_stay_intact_and_ordered_across_splits(
    spark, configure, csv_file, line_end, breaks
):
    configure({"spark.sql.files.maxPartitionBytes": "600"})
    rng = random.Random(1)
    fields = ["", "plain", '""', '"a,b"', '"12"" é𝄞"', "back\\"] * 6 + breaks
    records = [
        ",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(150)
    ] + ["no line end"]
    assert collect_sorted(
        read_records(spark, csv_file(line_end.join(records)))
    ) == list(enumerate(records))


def test_plain_file_is_split_into_multiple_partitions(spark, configure, csv_file):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert (
        read_csv(
            spark, csv_file("a,b\n" + '1,"x,y"\n' * 1000), {}
        ).rows.rdd.getNumPartitions()
        >= 8
    )


def test_long_field_is_not_truncated(spark, csv_file):
    text = 'say "this", ' * 50_000
    table = read_csv(spark, csv_file('a\n"' + text.replace('"', '""') + '"\n'), {})
    assert collect_sorted(table.rows) == [(1, text)]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ('a,b\n1,"open\n2,x\n', "never closed"),
        ('a,b\n1,x\n2,12" one\n3,7" two\n', "line 3"),
        ('a,b\n1,"x"y\n', "broken quoting in record 2"),
        ("a,b\n1,x\ry\n", "broken quoting in record 2"),
        ("a,b\n1,2\n1,2,3\n", "record 3 has more fields"),
        ("", "no header"),
    ],
)
def test_malformed_file_is_rejected(spark, csv_file, text, complaint):
    with pytest.raises(CsvFileError, match=complaint):
        read_csv(spark, csv_file(text), {})


def test_declared_types_cast_invalid_values_to_null_without_dropping_rows(
    spark, csv_file
):
    text = '\ufeffname,id,at\n"12"", LP",7,2024-02-29 23:59:59\n"",7.5,2023-02-29 00:00:00\n, 7\n'
    table = read_csv(
        spark, csv_file(text), {"id": "bigint", "at": "timestamp", "absent": "string"}
    )
    assert (table.row_count, table.column_count) == (3, 3)
    assert table.rows.orderBy("src_ord").toArrow().to_pydict() == {
        "src_ord": [1, 2, 3],
        "name": ['12", LP', "", None],
        "id": [7, None, None],
        "at": [datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC), None, None],
    }


def test_undeclared_types_are_inferred_from_first_100_records(spark, csv_file):
    records = [
        "flag,whole,real,blank,late",
        *["True,1,1,,1"] * 99,
        "FALSE,-2,2.5e1,,x",
        "maybe,2.5,x,y,z",
    ]
    df = read_csv(spark, csv_file("\n".join(records)), {}).rows
    assert [dtype for _, dtype in df.dtypes[1:]] == [
        "boolean",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted(df)[-2:] == [
        (100, False, -2, 25.0, None, "x"),
        (101, None, None, None, "y", "z"),
    ]


def test_duplicate_columns_are_renamed_except_first_match_of_declared_name(
    spark, csv_file
):
    df = read_csv(
        spark, csv_file("ID,id,id,,src_ord,a.b\n1,2,3,4,5,6\n"), {"id": "bigint"}
    ).rows
    assert df.columns == [
        "src_ord",
        "ID_1",
        "id",
        "id_3",
        "column_4",
        "src_ord_5",
        "a.b",
    ]
    assert df.first() == (1, 1, 2, 3, 4, 5, 6)


def test_csv_directory_can_be_parsed_into_catalog_tables(spark, csv_file, tmp_path):
    csv_file('genre,release_id\n"Folk,\nWorld",4\n', "release_genre.csv")
    csv_file('release_id,company\n1,12" Plant\n2,Fine\n', "release_company.csv")
    with pytest.raises(CsvFileError, match="release_company.csv"):
        read_folder(spark, str(tmp_path))
    records_df = read_folder(spark, str(tmp_path), damaged_as_lines=True)
    assert collect_sorted(find_malformed_records(records_df)) == [
        (1, "release_company.csv", "bad_quoting", '1,12" Plant')
    ]
    tables = parse_catalog_tables(records_df, ["release_genre", "release_style"])
    assert collect_sorted(tables["release_genre"]) == [(1, 4, "Folk,\nWorld")]
    assert tables["release_style"].isEmpty()


def test_part_files_are_read_as_one_file_in_numeric_order(spark, tmp_path):
    parts = {
        "part-99999": 'id,note\n1,"runs\n',
        "part-100000": 'on"\n2,x\n',
        "part-100001": "",
        "_SUCCESS": "",
    }
    (tmp_path / "table.csv").mkdir()
    (tmp_path / "unfinished.csv").mkdir()
    for name, text in parts.items():
        (tmp_path / "table.csv" / name).write_text(text)
    records = collect_sorted(
        read_folder(spark, str(tmp_path)), "record_id", "record_text"
    )
    assert records == [(0, "id,note"), (1, '1,"runs\non"'), (2, "2,x")]


def test_hidden_file_is_read_in_byte_ranges(spark, csv_file):
    lines = ["", "abc", "", "", "é" * 20, "a\r", "abcd", "last"]
    lines_df = read_lines(
        spark, csv_file("\n".join(lines), "_hidden.csv"), range_bytes=5
    )
    assert [line for *_, line in collect_sorted(lines_df)] == lines
