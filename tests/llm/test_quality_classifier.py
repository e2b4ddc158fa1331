import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose, shouting
from tests.support import make_df, collect_sorted
from waxledger.llm import queries
from waxledger.llm.ngrams import NgramFeatures
from waxledger.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_classifier,
    fit_sample,
    filter_by_quality_score,
    score_quality,
)
from waxledger.llm.sampling import sample_by_label

LABEL_SCHEMA = "doc_id long, label int"
LABELED_DOCS = [
    (seed, (shouting, prose, prose)[seed % 3](seed, 40 + seed)) for seed in range(60)
]


def test_solver_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    words = {1: list("abcdef"), 0: list("defghi")}
    texts_by_label = {
        label: [" ".join(rng.choice(words[label], 2)) for _ in range(40)]
        for label in words
    }
    sample = {label: (pa.array(texts), 40) for label, texts in texts_by_label.items()}
    config = TrainingConfig(
        NgramFeatures(word_widths=(1,), bits=8),
        cost=1.0,
        tolerance=1e-9,
        max_epochs=10_000,
    )
    model = fit_sample(sample, config)

    texts = pa.concat_arrays([sample[1][0], sample[0][0]])
    signs = np.repeat([1, -1], 40)
    indicators = model.features.indicators(texts)
    matrix = np.zeros((80, model.features.size))
    matrix[indicators.owners, indicators.values] = 1
    assert model.ratios == pytest.approx(
        np.log((matrix[:40].sum(axis=0) + 1) / (matrix[40:].sum(axis=0) + 1))
    )
    matrix *= model.ratios
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    signed_features = np.column_stack([matrix, np.ones(80)]) * signs[:, None]
    duals = np.zeros(80)
    kernel = signed_features @ signed_features.T
    for _ in range(50_000):
        duals = np.clip(duals - (kernel @ duals - 1) / 100, 0, 1)
    assert model.margins(texts) == pytest.approx(signs * (kernel @ duals), abs=1e-3)


def test_scoring_and_filtering_agree_on_unlabeled_and_edge_case_rows(spark):
    rows = [*LABELED_DOCS, *make_edge_case_rows(100)]
    labels = [(seed, min(seed % 3, 1)) for seed in range(30)] + [
        (None, 0),
        (31, None),
        (32, 7),
        (999, 0),
        (1, 1),
    ]
    docs_df = documents(spark, rows)
    model = fit_quality_classifier(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    scored = collect_sorted(score_quality(docs_df, model))
    assert [row[:1] for row in scored] == sort_rows(row[:1] for row in rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in scored
    )
    assert [predicted for _, _, predicted in scored[1:61]] == [0, 1, 1] * 20
    assert scored[61][1] == scored[62][1]
    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in scored if predicted
    ]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs_df = documents(spark, LABELED_DOCS[:4])
    model = fit_quality_classifier(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert (
        collect_sorted(score_quality(docs_df, model), "predicted") == [(predicted,)] * 4
    )


def test_sample_is_bounded_and_independent_of_row_order_and_duplicates(spark):
    rows = [
        (seed, prose(seed, 5 + 200 * (seed % 2)), "ab"[seed % 2]) for seed in range(400)
    ]
    samples = [
        sample_by_label(
            documents(spark, input_rows, partitions),
            F.col("lang"),
            max_rows=20,
            max_bytes=8_000,
            seed=1,
        )
        for input_rows, partitions in [
            (rows, 1),
            ([*reversed(rows), *[rows[0]] * 400, (400, "unlabelled")], 3),
        ]
    ]
    assert samples[0] == samples[1]
    (short_texts, short_total), (long_texts, long_total) = (
        samples[0]["a"],
        samples[0]["b"],
    )
    assert (len(short_texts), short_total, long_total) == (20, 200, 200)
    assert 6_000 < sum(map(len, long_texts.to_pylist())) <= 8_000


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, sample_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_df = scores_df.join(
        queries.read_quality_labels(spark, sample_dir), "doc_id"
    ).filter("held_out")
    recalls = (
        held_out_df.groupBy("label")
        .agg(F.expr("avg(int(predicted = label))"))
        .collect()
    )
    assert len(recalls) == 2
    assert all(recall >= 0.9 for _, recall in recalls)

    flipped_quality = F.expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted(scores_df)
