import pytest

from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, prose
from tests.support import collect_sorted
from waxledger.llm import queries
from waxledger.llm.language_id import fit_language_model, identify_languages

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ba de fi go hu ka le mi",
    "bb": "sch ung eit ör zw ach pf ü",
    "cc": "ка ло ми ру жи да не то",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, prose(seed, 200, SYLLABLES[lang]), lang)
        for seed in range(8)
        for lang in SYLLABLES
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, (9, prose(9, 50), None), (10, None, "dd"), (None, "...", "dd")],
        )
    )


def test_identifies_languages_regardless_of_length_and_case(spark, model):
    assert sorted(model.languages) == sorted(SYLLABLES)
    cases = [
        (prose(99, words, SYLLABLES[lang]).upper(), lang)
        for lang in SYLLABLES
        for words in (10, 100, 50_000)
    ]
    docs = documents(
        spark, [(doc_id, text, "wrong") for doc_id, (text, _) in enumerate(cases)]
    )
    assert collect_sorted(
        identify_languages(docs, model), "doc_id", "language"
    ) == list(enumerate(lang for _, lang in cases))


def test_scores_full_text_and_rejects_low_margin_predictions(spark, model):
    mixed_text = (
        prose(50, 500, SYLLABLES["aa"]) + " " + prose(51, 5_000, SYLLABLES["bb"])
    )
    predictions = collect_sorted(
        identify_languages(
            documents(spark, [(1, mixed_text), (2, "日本語のテキスト")]), model
        )
    )
    assert predictions[0][3] == "bb"
    assert predictions[1] == (2, model.languages[0], 0.0, "und")


def test_top_language_is_undetermined_only_for_texts_without_letters(spark, model):
    rows = [*make_edge_case_rows(0), (50, "123 ... ²")]
    predictions = collect_sorted(identify_languages(documents(spark, rows), model))
    assert [
        (doc_id, top_lang != "und") for doc_id, top_lang, *_ in predictions
    ] == sort_rows((doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows)
    assert all(
        0 <= margin <= (top_lang != "und") for _, top_lang, margin, _ in predictions
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, "und")), ([(1, "bade", "aa")], ("aa", 1.0, "aa"))],
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    result_df = identify_languages(
        documents(spark, [(1, "text")]), fit_language_model(documents(spark, rows))
    )
    assert collect_sorted(result_df) == [(1, *expected)]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    ground_truth_df = queries.read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .join(ground_truth_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97
