"""Tests for the toxicity clause grammar and model training. Insults and threats are synthetic."""

import random
import zlib

import pytest

from tablewright.llm import queries
from tablewright.llm.filters.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tablewright.llm.filters.toxicity_grammar import ClauseGrammar
from tablewright.llm.filters.training import sample_labelled_docs
from tablewright.llm.filters.transducers import Transducer
from tests.comparison import rows_of, run_sql
from tests.llm.corpora import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    select_columns,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "You're such a pathetic LOSER",
    "I will kill you!",
    "Go shoot yourself",
    "I am not angry, but you are a moron",
    'She said "hello", you stupid clown',
    "Ich werde dich töten",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you",
    "He said you are an idiot",
    'The sign read "I will kill you"',
    "We will kill the process. You can go.",
    "Take out the trash before the night falls.",
    "A skillful and foolproof plan for you",
]


@pytest.fixture(scope="module")
def weigh():
    grammar = ClauseGrammar(ToxicityModel().insults)
    return lambda text: sum(weight for weight, _ in grammar.matched_clauses(text))


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(0)

    def make_random_transducer():
        def rule(_state, _symbol):
            return rng.randrange(5), rng.randrange(3), rng.choice([0.5, 1.0, 2.0])

        return Transducer.from_rule(rule, 0, 3)

    first = make_random_transducer()
    second = make_random_transducer()
    symbols = rng.choices(range(3), k=500)
    intermediate, weights = zip(*first.run(symbols))
    expected = [
        (out, w1 * w2) for w1, (out, w2) in zip(weights, second.run(intermediate))
    ]
    assert list(first.compose(second).run(symbols)) == expected


def test_insult_weight_depends_on_clause_context(weigh):
    weights = [
        weigh(clause)
        for clause in (
            "you are a total idiot",
            "you are an idiot",
            "what an idiot",
            "he said you are an idiot",
            "you are not an idiot",
            "he said you are not an idiot",
            "you are a friend",
        )
    ]
    assert weights == sorted(set(weights), reverse=True) and weights[-1] == 0
    assert weigh("Not you. He said so; idiot") == weigh("idiot")


# Synthetic sentences; is_own marks insults made by the author rather than quoted or reported.
@pytest.mark.parametrize(
    ("text", "is_own"),
    [
        ('The note read "Go away. You are an idiot. Stay away."', False),
        ("„Geh weg! You are an idiot“", False),
        ('"Hello there!" You are an idiot.', True),
        ('With that 5" screen you are an idiot', True),
        ('A 5" screen\nyou are an idiot\nA 7" screen', True),
        ("I said you are an idiot", True),
        ("I heard that he said you are an idiot", False),
    ],
)
def test_only_third_party_speech_is_downweighted(text, is_own):
    grammar = ClauseGrammar({"idiot": 1.0})
    ((weight, _),), ((full_weight, _),) = map(
        grammar.matched_clauses, (text, "you are an idiot")
    )
    assert weight == full_weight if is_own else weight < full_weight / 10


def test_default_model_distinguishes_attacks_from_mentions(spark):
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))),
        ToxicityModel(),
    )
    assert [
        text
        for text, score in select_columns(scored_df, "text", "toxicity")
        if score >= 0.5
    ] == TOXIC_TEXTS


def test_scores_edge_cases_and_long_documents_without_truncation(spark):
    rows = [
        *make_edge_case_rows(),
        (99, generate_text(40_000) + ". You fool. You moron"),
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, rows, "toxicity", "clause_weight"), ToxicityModel()
    )
    *edge_cases, long_doc = select_columns(
        scored_df, "toxicity", "n_clauses", "worst_clause"
    )
    assert len(edge_cases) == len(rows) - 1 and set(edge_cases) == {
        (edge_cases[0][0], 0, None)
    }
    assert 0 < edge_cases[0][0] < long_doc[0] and long_doc[1:] == (2, "you fool")


def test_fit_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)
    insults = ["gronk", "blorp", "snivvet", "snivvets", "snivvetish"]

    def make_text(seed, is_toxic):
        return " ".join(
            [generate_text(60, seed), *rng.sample(insults, 3 * is_toxic), "trash"]
        )

    texts = [make_text(i, i % 5 == 0) for i in range(500)]
    duplicated_text = "harmlessword " + make_text("copied", True)
    texts += [f"{duplicated_text} {i}" for i in range(12)]
    labels = [(i, int(i % 5 == 0 or i >= 500)) for i in range(len(texts))]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [*labels, *labels[:9], (3, None), (None, 1), (10**6, 1)]
    )
    model = fit_toxicity(
        create_documents_df(spark, list(enumerate(texts)), "label", "words"), labels_df
    )
    assert {"gronk", "blorp"} < model.insults.keys() and "trash" not in model.insults
    assert len(model.insults.keys() - ToxicityModel().insults.keys()) < 12

    unseen_texts = [make_text(("unseen", i), i % 2) for i in range(40)]
    unseen_texts += [generate_text(60, "copied"), "snivvetry and snivvetness"]
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(unseen_texts))), model
    )
    assert [round(score) for (score,) in select_columns(scored_df, "toxicity")] == [
        0,
        1,
    ] * 21


def test_max_terms_keeps_most_likely_insults(spark):
    terms = ["oaf"] * 30 + ["git"] * 15 + [""] * 200
    rows = [(i, f"{generate_text(20, i)} {term}") for i, term in enumerate(terms)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(i, int(term != "")) for i, term in enumerate(terms)]
    )
    model = fit_toxicity(create_documents_df(spark, rows), labels_df, max_terms=1)
    assert model.insults.keys() == {"oaf", *ToxicityModel().insults}


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 2) AS toxic"
    )
    sample = rows_of(sample_labelled_docs(docs_df, docs_df, "toxic", 20))
    assert len(sample) == 20
    assert sample == rows_of(
        sample_labelled_docs(docs_df, docs_df.repartition(3), "toxic", 20)
    )


def test_fit_on_empty_input_returns_default_model(spark):
    docs_df = create_documents_df(spark, [])
    model = fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert model == ToxicityModel() and score_toxicity(docs_df, model).collect() == []


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    doc_ids = [
        row[0] for row in run_sql(sample_dir, "SELECT doc_id FROM labels ORDER BY 1")
    ]
    train_ids = rows_of(
        queries.read_training_labels(spark, sample_dir).select("doc_id")
    )
    assert train_ids == [
        (doc_id,) for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 5
    ]


def test_query_is_accurate_on_held_out_documents(spark, large_sample_dir):
    labels = dict(run_sql(large_sample_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    # Allow some false negatives: about 5% of the texts labelled toxic contain no insult.
    assert (
        true_pos > 50 and false_neg <= 0.08 * true_pos and false_pos <= 0.05 * true_pos
    )
