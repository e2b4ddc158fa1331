from types import SimpleNamespace

import pytest

from waxledger.sources import files


@pytest.mark.parametrize(
    ("scheme", "expected"),
    [("s3a", "s3"), ("s3n", "s3"), ("s3", "s3"), ("hdfs", "hdfs")],
)
def test_resolve_arrow_path_normalizes_uri_scheme(monkeypatch, scheme, expected):
    monkeypatch.setattr(files, "FileSystem", SimpleNamespace(from_uri=str))
    assert (
        files.resolve_arrow_path(f"{scheme}://store/s3a:name")
        == f"{expected}://store/s3a:name"
    )


def test_resolve_arrow_path_handles_special_characters(spark, tmp_path):
    path = str(tmp_path / "50% of #1 é 音楽")
    assert files.resolve_arrow_path(files.HadoopFileClient(spark).uri(path))[1] == path
