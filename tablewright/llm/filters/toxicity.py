"""Score document toxicity from the clauses matched by a weighted grammar.

Training learns two things from labels: a lexicon of insult words and stems, and a logistic
regression that maps the total and length-normalized clause weights to a probability.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.llm.arrays import struct_array
from tablewright.llm.batches import sanitize_utf8, with_computed_columns
from tablewright.llm.filters import toxicity_grammar as grammar
from tablewright.llm.filters.training import (
    collect_features,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from tablewright.runtime.scratch import materialize

# Priors: the log-odds that a seed word or any other term is an insult, and the fraction of texts
# containing an insult that are toxic.
_SEED_LOG_ODDS = 5.0
_TERM_LOG_ODDS = -7.0
_INSULT_PRECISION = 0.9
_MIN_TERM_STRENGTH = 0.25
_SHINGLE_WORDS = 5
# Set cover: each covered word halves a toxic text's weight, and a term needs this minimum gain.
_EXPLAINED, _LEAST_GAIN = 0.5, 0.5
# A stem also matches words unseen in training, so it needs a clearly higher gain than a whole word.
_STEM_DISCOUNT = 0.8
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon with term strengths, plus the intercept and the two feature weights.

    The default model covers common English insults and needs no training.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(grammar.SEED_INSULTS, 1.0)
    )
    coefficients: tuple[float, ...] = (-8.0, 3.0, 5.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 30_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on the texts of at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

    Null labels are ignored. Texts are deduplicated, and near duplicates also count once when
    learning the lexicon. Returns the default model if there are no labels.

    Every word and stem in the sample is scored. The lexicon is then selected from the seed
    insults and the top ``max_terms`` other terms, which bounds the size of the model.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_rows)
    insults = _learn_insult_lexicon(sample, max_terms)
    features_df = _with_clause_matches(sample, insults).withColumn(
        "features", F.array(*_feature_columns())
    )
    prior = ToxicityModel().coefficients
    coefficients = fit_logistic(
        *collect_features(features_df, len(prior) - 1), prior, _L2_PENALTY
    )
    return ToxicityModel(insults, tuple(coefficients.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, along with clause match details.

    ``n_clauses`` counts the matched clauses and ``clause_weight`` is their total weight.
    ``worst_clause`` is the highest-weighted one, lowercased: the first on ties, or null if none
    match. Scoring reads only the full ``text``, so IDs may be null or duplicated. Null and empty
    texts score as having no matches. Existing columns with these names are overwritten, and empty
    input produces empty output.
    """
    intercept, *weights = model.coefficients
    log_odds = (
        sum(weight * feature for weight, feature in zip(weights, _feature_columns()))
        + intercept
    )
    return _with_clause_matches(docs, model.insults).withColumn(
        "toxicity", sigmoid(log_odds)
    )


def _feature_columns() -> list[Column]:
    """Return log1p of the clause weight, total and per 1,000 characters (length floored at 500)."""
    length_in_thousands = F.greatest(F.length("text") / 1000, F.lit(0.5))
    return [
        F.log1p("clause_weight"),
        F.log1p(F.col("clause_weight") / length_in_thousands),
    ]


def _with_clause_matches(docs: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    broadcast_grammar = docs.sparkSession.sparkContext.broadcast(
        grammar.ClauseGrammar(insults)
    )

    def match_clauses(texts: pa.Array) -> pa.StructArray:
        matches = [
            broadcast_grammar.value.matched_clauses(text) for text in texts.to_pylist()
        ]
        worst_clauses = [
            max(clauses, key=lambda clause: clause[0], default=(0, None))[1]
            for clauses in matches
        ]
        return struct_array(
            n_clauses=pa.array(map(len, matches)),
            clause_weight=pa.array(
                float(sum(clause[0] for clause in clauses)) for clauses in matches
            ),
            worst_clause=pa.array(worst_clauses, pa.string()),
        )

    schema = "n_clauses int, clause_weight double, worst_clause string"
    return with_computed_columns(docs, sanitize_utf8(), match_clauses, schema)


def _learn_insult_lexicon(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return strengths for the seed words and the terms that best cover the toxic texts."""
    texts = with_computed_columns(
        sample,
        F.col("text"),
        _extract_words_and_minhash,
        "family long, words array<string>",
    )
    texts = texts.groupBy("family", "label").agg(F.min("words").alias("words"))
    texts = materialize(texts, "words")
    candidates = _select_candidate_terms(texts, max_terms)
    insults = {
        **ToxicityModel().insults,
        **{row.term: row.strength for row in candidates},
    }
    term_scores = {
        row.term: row.strength
        * row.precision
        * (_STEM_DISCOUNT if "*" in row.term else 1)
        for row in candidates
    }
    selected_terms = _greedy_set_cover(texts.filter("label"), term_scores)
    return {
        term: strength
        for term, strength in insults.items()
        if strength >= _MIN_TERM_STRENGTH
        and (term in selected_terms or term in grammar.SEED_INSULTS)
    }


def _extract_words_and_minhash(texts: pa.Array) -> pa.StructArray:
    """Return each text's distinct words and its MinHash, which most near duplicates share."""
    minhashes, words = [], []
    for text in texts.to_pylist():
        tokens = grammar.tokenize(grammar.normalize(text))
        shingles = zip(
            *[tokens[offset:] for offset in range(min(_SHINGLE_WORDS, len(tokens)))]
        )
        encoded = map(str.encode, map(" ".join, shingles))
        minhashes.append(min(map(xxhash.xxh3_64_intdigest, encoded), default=0) >> 1)
        words.append(sorted(set(tokens)))
    return struct_array(
        family=pa.array(minhashes), words=pa.array(words, pa.list_(pa.string()))
    )


def _select_candidate_terms(texts: DataFrame, max_terms: int) -> list[Row]:
    """Return the observed seed words and the top ``max_terms`` other terms by log-odds.

    ``strength`` is the probability that ``term`` is an insult, and ``precision`` is the fraction
    of its occurrences that are in toxic texts.
    """
    label_counts = [
        F.count_if("label").alias("toxic"),
        F.count_if(~F.col("label")).alias("clean"),
    ]
    n_toxic, n_clean = texts.agg(*label_counts).first()
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    insult_rate = base_rate + _INSULT_PRECISION * (1 - base_rate)

    word = F.col("word")
    stems = [
        F.when(
            F.length(word) > length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in grammar.STEM_LENGTHS
    ]
    is_seed = F.col("term").isin(grammar.SEED_INSULTS)
    log_odds = (
        F.when(is_seed, _SEED_LOG_ODDS).otherwise(_TERM_LOG_ODDS)
        + F.sum("toxic") * log(insult_rate / base_rate)
        + F.sum("clean") * log((1 - insult_rate) / (1 - base_rate))
    )
    terms = (
        texts.select("label", F.explode("words").alias("word"))
        .groupBy(word)
        .agg(*label_counts)
        .filter(~word.isin(list(grammar.CUE_TAGS)))
        .withColumn("term", F.explode(F.array(word, *stems)))
        .filter(F.isnotnull("term"))
        .groupBy("term")
        .agg(
            log_odds.alias("log_odds"),
            F.expr("sum(toxic) / sum(toxic + clean) AS precision"),
        )
        .withColumn("strength", sigmoid(F.col("log_odds")))
        .filter(is_seed | (F.col("strength") >= _MIN_TERM_STRENGTH))
        .orderBy(is_seed.desc(), F.desc("log_odds"), "term")
        .take(len(grammar.SEED_INSULTS) + max_terms)
    )
    return terms[: sum(row.term in grammar.SEED_INSULTS for row in terms) + max_terms]


def _greedy_set_cover(
    toxic_texts: DataFrame, term_scores: Mapping[str, float]
) -> set[str]:
    """Select terms greedily by their marginal gain in coverage of the toxic texts.

    This excludes harmless words that only co-occur with insults.
    """

    def get_candidate_terms(word: str) -> list[str]:
        return [term for term in grammar.get_lexicon_terms(word) if term in term_scores]

    def filter_candidate_words(word_lists: pa.ListArray) -> pa.StructArray:
        candidates = (
            list(filter(get_candidate_terms, words)) for words in word_lists.to_pylist()
        )
        return struct_array(words=pa.array(candidates, pa.list_(pa.string())))

    candidates_df = with_computed_columns(
        toxic_texts, F.col("words"), filter_candidate_words, "words array<string>"
    )
    word_lists = candidates_df.select("words").toArrow()["words"].combine_chunks()
    occurrences = pa.table(
        {"word": word_lists.flatten(), "text": word_lists.value_parent_indices()}
    )
    inverted_index = (
        occurrences.group_by("word").aggregate([("text", "list")]).sort_by("word")
    )
    uncovered_words = dict(
        zip(inverted_index["word"].to_pylist(), inverted_index["text_list"].to_numpy())
    )
    words_by_term = defaultdict(list)
    for word in uncovered_words:
        for term in get_candidate_terms(word):
            words_by_term[term].append(word)

    text_weights = np.ones(len(word_lists))
    selected_terms = set()
    # Lazy greedy selection: gains never increase, so a term that still ranks first after its gain
    # is recomputed is the best. Ties go to the longest term.
    heap = sorted((-np.inf, -len(term), term) for term in words_by_term)
    while heap:
        _, neg_length, term = heapq.heappop(heap)
        words = [word for word in words_by_term[term] if word in uncovered_words]
        gain = term_scores[term] * sum(
            text_weights[uncovered_words[word]].sum() for word in words
        )
        if gain < _LEAST_GAIN:
            continue
        if heap and (-gain, neg_length, term) > heap[0]:
            heapq.heappush(heap, (-gain, neg_length, term))
            continue
        selected_terms.add(term)
        for word in words:
            text_weights[uncovered_words.pop(word)] *= _EXPLAINED
    return selected_terms
