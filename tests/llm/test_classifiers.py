"""Tests for the quality and toxicity classifiers. All insults and threats are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm.examples import sample_labelled_examples
from martwright.llm.quality import Ftrl, HashedNgrams, QualityModel, train_quality_model
from martwright.llm.queries import quality_scores, toxicity_scores
from martwright.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)
from martwright.llm.transducers import Arc, Transducer
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.fakes import fail_first_attempt
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    get_holdout_predictions,
    make_labels,
    generate_text,
    with_conflicting_columns,
)

CLAUSE_WEIGHTS = {
    "Nice weather today.": [],
    "idiot": [1.0],
    "He is an idiot": [1.5],
    "You IDIOT!": [2.0],
    "what an idiot you are": [2.0],
    "you utter moron": [3.0],
    "stupid, stupid moron": [3.0],
    "You are not an idiot": [0.1],
    "you aren't stupid": [0.1],
    "you are not not stupid": [2.0],
    "No, you idiot": [2.0],
    "The witness said you are an idiot": [0.2],
    'The word "idiot" is rude': [0.1],
    "That is what I said. You idiot\nmoron": [2.0, 1.0],
    "Nobody asked you utter moron": [3.0],
    "I said you are an idiot": [2.0],
    "Ann claims I said you are an idiot": [0.2],
    "Ann said it works, but you are an idiot": [2.0],
    'It read "Go away. You idiot." You moron': [0.2, 2.0],
    'A 5" nail, you idiot\nand a 2" one': [2.0],
    "I will kill you": [4.0],
    "we're going to hurt them": [3.0],
    "I will never hurt you": [0.2],
    "I will kill the job for you": [],
    "These shoes hurt you": [],
}


def test_composition_matches_applying_transducers_sequentially():
    rng, symbols = random.Random(0), range(2)

    def make_random_transducer() -> Transducer:
        def make_arcs(*_) -> list[Arc]:
            return [
                Arc(rng.randrange(3), rng.choice(symbols), rng.random())
                for _ in range(2)
            ]

        return Transducer.explore(symbols, 0, make_arcs, lambda _: rng.random())

    first = make_random_transducer()
    second = make_random_transducer()
    for word in product(symbols, repeat=4):
        paths = [(0, (), 1.0)]
        for symbol in word:
            steps = (
                (path, arc) for path in paths for arc in first.arcs[path[0]][symbol]
            )
            paths = [
                (arc.target, (*out, arc.output), weight * arc.weight)
                for (_, out, weight), arc in steps
            ]
        expected = sum(
            weight * first.finals[end] * second.total_weight(out, [1] * 4, 0)
            for end, out, weight in paths
        )
        assert first.compose(second).total_weight(word, [1] * 4, 0) == pytest.approx(
            expected
        )


def test_clause_weights_reflect_target_threat_negation_and_reported_speech(spark):
    for row in (
        ToxicityModel()
        .score(make_documents(spark, enumerate(CLAUSE_WEIGHTS)))
        .collect()
    ):
        assert [clause.weight for clause in row.clauses] == pytest.approx(
            CLAUSE_WEIGHTS[row.text]
        ), row.text
        assert (row.score >= TOXICITY_THRESHOLD) == (
            sum(CLAUSE_WEIGHTS[row.text]) > 1
        ), row.text


def test_clause_at_end_of_long_text_has_correct_offsets(spark):
    text = "Ça va \N{FISH}. " * 150_000 + "I will kill you!"
    row = (
        ToxicityModel()
        .score(make_documents(spark, [(1, "é"), (2, text)]))
        .filter("doc_id = 2")
        .first()
    )
    assert [text[start:end] for start, end, _ in row.clauses] == [
        "I will kill you!"
    ] and row.score > 0.9


def test_learns_insults_but_ignores_words_from_duplicated_text(either_spark):
    rng = random.Random(1)
    duplicated_text = f"{generate_text(rng, 40)} blorgul rarely seen bystander {generate_text(rng, 40)}"
    toxic = [
        f"{generate_text(rng, 20)} blorg{rng.choice(['ul', 'an', 'ette'])} {generate_text(rng, 20)}"
        for _ in range(40)
    ]
    toxic += [f"{duplicated_text} {generate_text(rng, 2)}" for _ in range(40)]
    texts = toxic + [generate_text(rng, 80) for _ in range(600)]
    labels = make_labels(
        either_spark,
        ((doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))),
    )
    model = train_toxicity_model(make_documents(either_spark, enumerate(texts)), labels)
    assert model.insults and all(entry.startswith("blor") for entry in model.insults)
    unseen_docs = make_documents(
        either_spark, enumerate(["you blorgissimo", "a bystander", "it is not blorgul"])
    )
    assert sorted(row.doc_id for row in model.keep_harmless(unseen_docs).collect()) == [
        1,
        2,
    ]


def test_stem_requires_multiple_insults_and_does_not_match_bare_word(spark):
    rng = random.Random(4)
    insults = [
        "pathetic",
        "worthless",
        "idiot",
        "idiots",
        "muckhead",
        "muckface",
        "muckbrain",
    ]
    toxic = [
        f"{generate_text(rng, 20)} {insult} {generate_text(rng, 20)}"
        for insult in insults * 15
    ]
    texts = toxic + [f"{generate_text(rng, 80)} muck" for _ in range(600)]
    labels = make_labels(
        spark, ((doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts)))
    )
    model = train_toxicity_model(make_documents(spark, enumerate(texts)), labels)
    non_toxic = [
        "your path is worth it",
        "you know the idiom",
        "you muck out the stable",
    ]
    unseen_docs = make_documents(
        spark, enumerate([*non_toxic, "you are pathetic", "you muckwit"])
    )
    assert sorted(
        row.text for row in model.keep_harmless(unseen_docs).collect()
    ) == sorted(non_toxic)


def test_learns_stem_from_rare_words_despite_some_non_toxic_matches(spark):
    rng = random.Random(5)

    def make_text(num_insults: int) -> str:
        return " ".join(
            f"{generate_text(rng, 10)} snarg{generate_text(rng, 1, 10**9)}"
            for _ in range(num_insults)
        )

    toxic = [make_text(8) for _ in range(10)]
    texts = [
        *toxic,
        *(make_text(1) for _ in range(5)),
        *(generate_text(rng, 80) for _ in range(600)),
    ]
    labels = make_labels(
        spark, ((doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts)))
    )
    assert (
        "snarg*"
        in train_toxicity_model(make_documents(spark, enumerate(texts)), labels).insults
    )


def test_unregularised_ftrl_matches_gradient_descent_with_per_feature_learning_rates():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    state = np.zeros((2, 6))
    weights = np.zeros(6)
    squared_gradient_sums = np.zeros(6)
    for _ in range(50):
        features = rng.choice(6, 3, replace=False)
        values = rng.random(3)
        label = rng.random() < 0.5
        learner.learn(state, features, values, label)
        gradient = (1 / (1 + np.exp(-weights[features] @ values)) - label) * values
        squared_gradient_sums[features] += gradient**2
        weights[features] -= (
            0.5 * gradient / (1 + np.sqrt(squared_gradient_sums[features]))
        )
    assert learner.weights(*state) == pytest.approx(weights)
    assert not Ftrl(l1=100).weights(*state).any()


def test_features_are_independent_of_other_texts_in_batch():
    single = HashedNgrams(order=3)(pa.array(["b c!"]))
    batch = HashedNgrams(order=3)(pa.array(["a b", "b c!", "", "!"]))
    mask = batch.rows == 1
    assert (batch.features[mask] == single.features).all() and (
        batch.values[mask] == single.values
    ).all()


def test_examples_are_bounded_distinct_and_sharded_by_id(spark, monkeypatch):
    monkeypatch.setattr("martwright.llm.examples._EXAMPLES_PER_SHARD", 30)
    docs = spark.range(600).selectExpr("id % 300 AS doc_id", "string(id % 300) AS text")
    examples = sample_labelled_examples(
        docs, docs.selectExpr("doc_id", "1 AS label"), 100, "doc_id", "text"
    )
    assert (examples.count(), examples.rdd.getNumPartitions()) == (100, 4)


def test_weights_are_deterministic_across_partitioning_and_task_retries(
    spark, spark_at_scale
):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, 30) + " | buy" * (doc_id % 2))
        for doc_id in range(100)
    ]
    inputs = make_documents(spark, rows), fail_first_attempt(
        make_documents(spark_at_scale, rows[::-1]).repartition(5)
    )
    first, second = (
        train_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"))
        for docs in inputs
    )
    assert first.weights.any() and (first.weights == second.weights).all()


@pytest.mark.parametrize(
    "model",
    [
        QualityModel(HashedNgrams(3, 6), np.linspace(-1, 1, 64)),
        ToxicityModel({"écol*": 0.9, "one": 1.0}, [-1, 2, 3]),
    ],
    ids=["quality", "toxicity"],
)
def test_save_and_load_preserves_scores(spark, tmp_path, model):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    path = str(tmp_path / "model")
    model.save(spark, path)
    loaded = type(model).load(spark, path)
    assert_same_rows(
        *(
            collect_rows(m.score(docs).select("doc_id", "score"))
            for m in (loaded, model)
        )
    )


@pytest.mark.parametrize(
    "query, label, recall",
    [(quality_scores, "quality", 0.99), (toxicity_scores, "toxic", 0.8)],
)
def test_held_out_accuracy(spark, larger_dir, query, label, recall):
    predictions = get_holdout_predictions(query(spark, larger_dir), larger_dir, label)
    assert (
        np.mean([predicted for actual, predicted in predictions if actual == 1])
        >= recall
    )
    assert (
        np.mean([predicted for actual, predicted in predictions if actual == 0]) <= 0.01
    )


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
@pytest.mark.parametrize(
    "marks",
    [
        [],
        [(0, 1), (1, 0)],
        [(3, 1), (3, 0), (4, 0), (5, None), (None, 1), (7, 0), (8, 1), (99, 0)],
    ],
    ids=["no labels", "labels of empty texts", "odd labels"],
)
def test_scores_every_edge_case_row(spark, train, marks):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))
    model = train(docs, make_labels(spark, marks))
    scored_docs = model.score(docs)
    assert scored_docs.columns == docs.columns and "Exchange" not in get_query_plan(
        scored_docs
    )
    rows = scored_docs.collect()
    assert_same_rows([row[:2] for row in rows], EDGE_CASE_ROWS)
    assert (
        all(0 <= row.score <= 1 for row in rows)
        and len({row.score for row in rows if not row.text}) == 1
    )
    assert collect_rows(model.score(docs.limit(0))) == []
