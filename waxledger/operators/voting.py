"""A count-based voting classifier: each signal (feature) of an item votes for every target it co-occurred with.

Training is a single aggregation and the model is a table, so signals can be high-cardinality, like artists or labels.
Targets come from a fixed set, such as genres, so all votes for a signal fit in one row.
Inputs are distinct (`item`, `signal`) rows and distinct (`item`, `target`) rows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waxledger.operators.partitioning import repartition_by_key
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.workspace import materialize

# Smoothing pseudo-count added to each signal's total to down-weight rare signals.
PRIOR_SIGHTINGS = 2
# Limits the size of the target list, which is collected to the driver and broadcast.
MAX_TARGETS = 30_000
# Votes are fixed-point integers so that sums do not depend on the order of addition.
_FULL_VOTE = 1_000_000
_TALLY_CELLS = 1 << 21
# Maximum number of cells in the broadcast matrix that holds the longest vote vectors.
_COMMON_CELLS = 1 << 21
# A sparse vote vector (`ballot`) is a packed array of these entries, which Spark treats as opaque binary.
# The code ~n references row n of the broadcast matrix.
_ENTRY = np.dtype([("code", "<i2"), ("votes", "<i8")])
_MAX_COMMON = 1 << 15
_BALLOT_SCHEMA = "item bigint, ballot binary"


@dataclass(frozen=True)
class VotingModel:
    """A fitted model: `targets` by descending frequency, and `ballots` mapping each `signal` to its vote vector.

    The most frequent signals also have the longest vectors. These are stored once in the dense matrix `common`,
    which has one column per target, and the `ballot` of such a signal holds only a row reference.
    """

    targets: list[str]
    ballots: DataFrame
    common: np.ndarray


def fit_voting_model(
    signals: DataFrame, targets: DataFrame, weight: str = "1"
) -> VotingModel:
    """Fit each signal's votes as its smoothed target frequencies times `weight`, a SQL expression over `signal`."""
    target_counts = targets.groupBy("target").count().orderBy(F.desc("count"), "target")
    target_names = [row.target for row in target_counts.take(MAX_TARGETS + 1)]
    if len(target_names) > MAX_TARGETS:
        raise ValueError(f"There are more than {MAX_TARGETS} targets to vote for")
    codes = create_small_dataframe(
        targets.sparkSession,
        list(enumerate(target_names)),
        "code smallint, target string",
    )
    cooccurrences = (
        signals.join(targets.join(F.broadcast(codes), "target"), "item")
        .groupBy("signal", "code")
        .count()
    )
    signal_stats = cooccurrences.groupBy("signal").agg(
        F.expr("sort_array(collect_list(struct(code, count))) AS seen"),
        F.expr(f"{_FULL_VOTE} * {weight} / (sum(count) + {PRIOR_SIGHTINGS}D) AS worth"),
    )
    votes_expr = "transform(seen.count, n -> ceil(n * worth)) AS votes"
    return _packed(
        target_names,
        materialize(
            signal_stats.selectExpr("signal", "seen.code AS codes", votes_expr)
        ),
    )


def predict_top_targets(
    signals: DataFrame, model: VotingModel, seats: int
) -> DataFrame:
    """Return the top `seats` targets, as the array `elected`, for each `item` that receives any votes.

    Ties go to the more frequent target. Votes are partially aggregated before the shuffle, so an item
    with many signals shuffles only a few vectors.
    """
    target_names = pa.array(model.targets, pa.string())
    num_targets = len(model.targets)
    common_votes = signals.sparkSession.sparkContext.broadcast(model.common)

    def preaggregate_votes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_indices = np.unique(batch["item"].to_numpy(), return_inverse=True)[1]
            # Summing is only guaranteed to save space if an item's vectors have more entries than there are targets.
            should_combine = (
                np.bincount(item_indices, _entries(batch["ballot"])[0]) > num_targets
            )[item_indices]
            yield batch.filter(~should_combine)
            for items, sums in _sum_votes_by_item(
                [batch.filter(should_combine)], common_votes.value
            ):
                yield pa.record_batch(
                    [items, _to_sparse_votes(sums)], schema=batch.schema
                )

    def select_top_targets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for items, sums in _merge_boundary_items(
            _sum_votes_by_item(batches, common_votes.value)
        ):
            top_codes = np.empty((len(items), min(seats, num_targets)), np.int64)
            for rank in range(top_codes.shape[1]):
                top_codes[:, rank] = sums.argmax(axis=1)
                sums[np.arange(len(items)), top_codes[:, rank]] = np.iinfo(np.int64).min
            offsets = np.arange(len(items) + 1, dtype=np.int32) * top_codes.shape[1]
            predictions = pa.ListArray.from_arrays(
                offsets, target_names.take(top_codes.ravel())
            )
            yield pa.record_batch({"item": items, "elected": predictions})

    item_votes = (
        signals.join(model.ballots, "signal")
        .select("item", "ballot")
        .mapInArrow(preaggregate_votes, _BALLOT_SCHEMA)
    )
    return (
        repartition_by_key(item_votes, "item")
        .sortWithinPartitions("item")
        .mapInArrow(select_top_targets, "item bigint, elected array<string>")
    )


def _packed(target_names: list[str], signal_votes: DataFrame) -> VotingModel:
    """Build a model by packing the materialized `codes` and `votes` arrays of each `signal` into binary vectors."""
    max_common_rows = min(_MAX_COMMON, _COMMON_CELLS // max(len(target_names), 1))
    longest_vectors = (
        signal_votes.orderBy(F.array_size("codes").desc(), "signal")
        .limit(max_common_rows)
        .toArrow()
    )
    common_signals, codes, votes = (
        column.combine_chunks() for column in longest_vectors.columns
    )
    common_votes = np.zeros((len(longest_vectors), len(target_names)), np.int64)
    rows = np.repeat(np.arange(len(longest_vectors)), codes.value_lengths())
    common_votes[rows, codes.flatten().to_numpy()] = votes.flatten().to_numpy()

    def pack_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = (batch[name].flatten().to_numpy() for name in ("codes", "votes"))
            inline_vectors = _build_vote_vectors(
                batch["codes"].value_lengths().to_numpy(), *entries
            )
            common_index = pc.index_in(batch["signal"], common_signals)
            references = _build_vote_vectors(
                np.ones(len(batch), int), ~common_index.fill_null(0).to_numpy(), 0
            )
            yield pa.record_batch(
                {
                    "signal": batch["signal"],
                    "ballot": pc.if_else(
                        common_index.is_null(), inline_vectors, references
                    ),
                }
            )

    schema = (
        f"signal {signal_votes.schema['signal'].dataType.simpleString()}, ballot binary"
    )
    return VotingModel(
        target_names,
        materialize(signal_votes.mapInArrow(pack_votes, schema)),
        common_votes,
    )


def _build_vote_vectors(
    lengths: np.ndarray, codes: np.ndarray, votes: np.ndarray | int
) -> pa.Array:
    """Pack flattened `codes` and `votes` into binary vectors whose entry counts are given by `lengths`."""
    entries = np.empty(len(codes), _ENTRY)
    entries["code"], entries["votes"] = codes, votes
    offsets = (
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) * _ENTRY.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _to_sparse_votes(sums: np.ndarray) -> pa.Array:
    rows, codes = np.nonzero(sums)
    return _build_vote_vectors(
        np.bincount(rows, minlength=len(sums)), codes, sums[rows, codes]
    )


def _entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary vote vectors into per-vector entry counts and a flat array of entries."""
    vectors = vectors.cast(pa.large_binary())
    _, offsets, data = vectors.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(vectors) + 1, 8 * vectors.offset)
    return np.diff(offsets) // _ENTRY.itemsize, np.frombuffer(
        data[offsets[0] : offsets[-1]], _ENTRY
    )


def _sum_votes_by_item(
    batches: Iterable[pa.RecordBatch], common_votes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum vote vectors in bounded chunks, yielding each chunk's sorted items and one row of totals per item."""
    num_targets = common_votes.shape[1]
    for batch in batches:
        for start in range(0, len(batch), _TALLY_CELLS // num_targets):
            chunk = batch.slice(start, _TALLY_CELLS // num_targets)
            items, rows = np.unique(chunk["item"].to_numpy(), return_inverse=True)
            lengths, entries = _entries(chunk["ballot"])
            rows = np.repeat(rows, lengths)
            codes = entries["code"].copy()
            sums = np.zeros((len(items), num_targets), np.int64)
            # Reference entries carry zero votes, so clamping their negative codes to column 0 is safe.
            np.add.at(
                sums.ravel(),
                rows * num_targets + np.maximum(codes, 0),
                entries["votes"].copy(),
            )
            references = np.flatnonzero(codes < 0)
            for row, code in zip(rows[references].tolist(), codes[references].tolist()):
                sums[row] += common_votes[~code]
            yield items, sums


def _merge_boundary_items(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge the totals of an item that spans a chunk boundary into the later chunk. Input must be sorted by item."""
    pending = next(chunks, None)
    for items, sums in chunks:
        if pending[0][-1] == items[0]:
            sums[0] += pending[1][-1]
            pending = pending[0][:-1], pending[1][:-1]
        yield pending
        pending = items, sums
    if pending:
        yield pending
