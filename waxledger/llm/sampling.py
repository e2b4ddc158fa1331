"""Seeded stratified sampling of labelled texts, bounded so that a model can be trained on one machine."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.texts import plain, to_string_list
from waxledger.operators.small_tables import create_small_dataframe
from waxledger.workspace import materialize

MAX_LABELS = 256
# Sample each label at this multiple of the rate needed to reach its limits, so that variance does not leave it short.
_OVERSAMPLING_FACTOR = 2
_MIN_SAMPLE_SIZE = 32


def sample_by_label(
    docs: DataFrame,
    labels: DataFrame | Column,
    max_rows: int,
    max_bytes: int,
    seed: int,
) -> dict[object, tuple[pa.Array, int]]:
    """Return each label's sampled texts (untruncated, in seeded hash order) and its total number of distinct texts.

    `labels` is a column of `docs`, or a DataFrame of `doc_id` and `label`. Each label is capped at `max_rows` texts
    and `max_bytes` bytes. Texts are deduplicated within each label, and unlabelled rows are dropped. Only hashes and
    sizes are shuffled until the sample is selected.
    """
    text = F.coalesce("text", F.lit(""))
    text_hash = F.xxhash64(F.lit(seed), text).alias("draw")
    metadata_cols = [text_hash, F.octet_length(text).alias("n_bytes")]
    if isinstance(labels, DataFrame):
        labelled = (
            docs.select("doc_id", *metadata_cols)
            .join(labels.select("doc_id", "label"), "doc_id")
            .drop("doc_id")
        )
    else:
        labelled = docs.select(*metadata_cols, labels.alias("label"))
    population = materialize(labelled.filter("label IS NOT NULL").distinct())

    label_sizes = population.groupBy("label").agg(
        F.count("*").alias("texts"), F.sum("n_bytes").alias("bytes")
    )
    totals = label_sizes.take(MAX_LABELS + 1)
    if len(totals) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} labels")
    fraction_expr = f"least({max_rows} / texts, {max_bytes} / greatest(bytes, 1))"
    candidates = population.join(
        F.broadcast(
            create_small_dataframe(docs.sparkSession, totals, label_sizes.schema)
        ),
        "label",
    ).filter(
        f"draw / pow(2, 64) + 0.5 <= greatest({_OVERSAMPLING_FACTOR} * {fraction_expr}, {_MIN_SAMPLE_SIZE} / texts)"
    )

    keys_by_label = {row.label: [] for row in totals}
    remaining_bytes = {row.label: max_bytes for row in totals}
    for key, n_bytes, label in sorted(
        candidates.select("draw", "n_bytes", "label").collect()
    ):
        if len(keys_by_label[label]) < max_rows and n_bytes <= remaining_bytes[label]:
            keys_by_label[label].append(key)
            remaining_bytes[label] -= n_bytes

    sample_keys = create_small_dataframe(
        docs.sparkSession,
        [(key,) for keys in keys_by_label.values() for key in keys],
        "draw long",
    )
    sample = (
        docs.select(text_hash, text.alias("text"))
        .join(F.broadcast(sample_keys), "draw", "left_semi")
        .distinct()
        .toArrow()
    )
    text_by_key = dict(
        zip(sample["draw"].to_pylist(), to_string_list(plain(sample["text"])))
    )
    return {
        row.label: (
            pa.array(
                [text_by_key[key] for key in keys_by_label[row.label]], pa.string()
            ),
            row.texts,
        )
        for row in totals
    }
