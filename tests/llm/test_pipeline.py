"""Tests for the corpus pipeline, using synthetic documents with known data quality issues."""

import pytest

import corpus_pipeline
from tablewright.runtime.scratch import materialize
from tests.awkward_data import write_parquet_file
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import create_df, select_columns, generate_text
from tests.test_queries import simulate_executor_loss

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(60, "passage")
LONG_TEXT = generate_text(20_000, "long")
TEXTS_BY_CASE = {
    "toxic": f"{generate_text(40, 'toxic')} You stupid clown. What a moron.",
    "junk": "CLICK!! HERE!! " * 50,
    "null": None,
    "empty": "",
    "long": LONG_TEXT,
    "near copy": LONG_TEXT + " again",
    "copy": generate_text(80, 0),
    "quoting": f"{generate_text(70, 'a')}1{PASSAGE}2{generate_text(70, 'b')}",
    "passage alone": PASSAGE,
}
DOC_IDS_BY_CASE = {
    name: doc_id for doc_id, name in enumerate(TEXTS_BY_CASE, start=1000)
}


def make_document_row(doc_id, text):
    n_chars = None if text is None else len(text)
    return doc_id, text, "en" if doc_id else None, "web" if text else None, n_chars


def write_data_folder(data_dir, texts, labels):
    write_parquet_file(
        data_dir / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [make_document_row(*row) for row in enumerate(texts)],
    )
    write_parquet_file(
        data_dir / "labels.parquet",
        "doc_id bigint, quality bigint, toxic bigint",
        labels,
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def labelled_dir(tmp_path_factory):
    label_pairs = [(1, 0), (1, 0), (0, 0), (1, 1)] * 25
    texts = [
        (generate_text(40 + 9 * seed, seed) if quality else "BUY!! NOW!! " * seed)
        + " you idiot." * 3 * toxic
        for seed, (quality, toxic) in enumerate(label_pairs)
    ]
    labels = [(doc_id, *pair) for doc_id, pair in enumerate(label_pairs)]
    return write_data_folder(tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_drops_only_its_target_documents(spark, labelled_dir):
    clean_rows = [
        *[(doc_id, generate_text(80, doc_id)) for doc_id in range(20)],
        (None, generate_text(80, "no id")),
    ]
    rows = [
        make_document_row(*row)
        for row in [
            *clean_rows,
            clean_rows[5],
            *zip(DOC_IDS_BY_CASE.values(), TEXTS_BY_CASE.values()),
        ]
    ]
    conflicting_columns = "7 AS toxicity", "7 AS quality", "7 AS `a.b`"
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", *conflicting_columns
    )
    schema, dropped_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.collect()}
        docs = materialize(stage(spark, docs, labelled_dir), name)
        dropped_ids_by_stage.append(input_ids - {row.doc_id for row in docs.collect()})
        assert docs.dtypes == schema
    expected_drops = [
        ["toxic"],
        ["junk", "null", "empty"],
        ["near copy", "copy"],
        ["passage alone"],
    ]
    assert dropped_ids_by_stage == [
        set(map(DOC_IDS_BY_CASE.get, names)) for names in expected_drops
    ]

    expected_rows = [
        *clean_rows,
        (DOC_IDS_BY_CASE["long"], LONG_TEXT),
        (DOC_IDS_BY_CASE["quoting"], TEXTS_BY_CASE["quoting"].replace(PASSAGE, "")),
    ]
    assert_same_rows(
        rows_of(docs), [(*make_document_row(*row), 7, 7, 7) for row in expected_rows]
    )
    packed = corpus_pipeline.pack(spark, docs, labelled_dir).filter(
        "bin_id IS NOT NULL"
    )
    assert set(select_columns(packed, "doc_id")) == {row[:1] for row in expected_rows}


def test_pipeline_returns_no_rows_for_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, [], [])).collect() == []
    )


@pytest.mark.parametrize(
    "stage",
    [
        corpus_pipeline.drop_near_copies,
        corpus_pipeline.cut_repeated_passages,
        corpus_pipeline.pack,
    ],
)
def test_stage_is_deterministic_after_repartition_and_executor_loss(
    spark, as_if_large, stage
):
    rows = [
        make_document_row(
            doc_id, generate_text(50, doc_id % 40) + PASSAGE * (doc_id % 2)
        )
        for doc_id in range(60)
    ]
    expected = rows_of(stage(spark, create_df(spark, DOCUMENTS_SCHEMA, rows), ""))
    repartitioned = create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(5)
    result = stage(spark, repartitioned, "")
    for _ in range(2):
        assert rows_of(result) == expected
        simulate_executor_loss(spark)
