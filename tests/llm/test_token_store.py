import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose
from tests.support import make_df, collect_sorted
from waxledger.llm import queries
from waxledger.llm.seekable import CorruptFile, SeekableReader, SeekableWriter
from waxledger.llm.token_store import read_token_store, write_token_store
from waxledger.llm.tokenization import load_tokenizer, read_tokenizer

ROWS = [
    *make_edge_case_rows(100),
    *((seed, prose(seed, 60)) for seed in range(30, -10, -1)),
    *[(7, prose(7, 60))] * 20,
]


def expected_store(rows) -> list[tuple]:
    tokenizer, rows = load_tokenizer(read_tokenizer(queries.TOKENIZER)), sort_rows(rows)
    ids_per_doc = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, ids_per_doc)
    ]


def write_seekable_bytes(frames: list[bytes]) -> bytes:
    file = pa.BufferOutputStream()
    writer = SeekableWriter(file, level=1)
    for frame in frames:
        writer.add(frame)
    writer.finish(b"note")
    return file.getvalue().to_pybytes()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("store") / "odd [name] 100%"
    write_token_store(
        documents(spark, ROWS),
        str(path),
        read_tokenizer(queries.TOKENIZER),
        1,
        file_bytes=2_000,
    )
    return path


def test_seekable_file_is_valid_zstandard_and_supports_random_access():
    frames = [b"first" * 50, b"", b"third"]
    data = write_seekable_bytes(frames)
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).readall() == b"".join(frames)
    reader = SeekableReader(pa.BufferReader(data))
    assert (reader.note, reader.sizes.tolist()) == (b"note", [250, 0, 5])
    assert list(reader.frames([2, 0, 1])) == [frames[2], frames[0], frames[1]]


def test_corruption_raises_only_when_affected_frame_is_read():
    # The file is corrupted on purpose.
    data = write_seekable_bytes([b"one", b"two"]).replace(b"one", b"owe")
    assert list(SeekableReader(pa.BufferReader(data)).frames([1])) == [b"two"]
    with pytest.raises(CorruptFile, match="checksum"):
        list(SeekableReader(pa.BufferReader(data)).frames([0]))
    with pytest.raises(CorruptFile, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_rows_round_trip_in_order_across_shards(spark, store):
    assert len(list(store.glob("*.zst"))) > 5
    # Simulate a partial file left by a lost executor and not listed in any manifest.
    (store / "shard-00000-lost.zst").write_bytes(b"half")
    assert collect_sorted(read_token_store(spark, str(store))) == expected_store(ROWS)


def test_looks_up_documents_by_id_across_shards(spark, store):
    doc_ids_df = make_df(
        spark, [(7,), (7,), (-9,), (100,), (55,), (10**9,), (None,)], "doc_id long"
    )
    expected = [row for row in expected_store(ROWS) if row[0] in (7, -9, 100)]
    assert collect_sorted(read_token_store(spark, str(store), doc_ids_df)) == expected


def test_lookup_decompresses_only_requested_documents(spark, tmp_path):
    rows = [(1, "one"), (2, "two")]
    write_token_store(
        documents(spark, rows), str(tmp_path), read_tokenizer(queries.TOKENIZER), 1
    )
    first_shard = min(tmp_path.glob("*.zst"))
    # The first frame is corrupted on purpose.
    first_shard.write_bytes(b"\0\0\0\0" + first_shard.read_bytes()[4:])
    second_doc_df = read_token_store(
        spark, str(tmp_path), make_df(spark, [(2,)], "doc_id long")
    )
    assert collect_sorted(second_doc_df) == expected_store(rows)[1:]
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_store(spark, str(tmp_path)).collect()


def test_sample_round_trips_across_partitions(spark, sample_dir, as_if_large):
    stored = expected_store(
        collect_sorted(
            queries.read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stored]
    assert collect_sorted(queries.stored_tokens(spark, sample_dir)) == expected
