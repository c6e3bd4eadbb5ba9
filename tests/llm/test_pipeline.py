"""End-to-end tests for the corpus pipeline's filtering stages and packed output. All texts are synthetic."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from martwright.llm.bpe import decode_ids
from martwright.llm.queries import PACKING_VOCABULARY
from martwright.llm.stages import run_stages
from martwright.llm.vocabularies import read_ranks, vocabulary_path
from martwright.runtime import stage
from martwright.sources.file_system import set_marker
from tests.fakes import Stopped
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.tables import make_df

GOOD = range(200)
JUNK = range(200, 260)
TOXIC = range(260, 300)
COPY, NEAR_COPY, LETTER = 300, 301, 302


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(0)
    good = [generate_text(rng, 120) for _ in GOOD]
    junk = [generate_text(rng, 120).replace(" ", " | ") for _ in JUNK]
    toxic = [
        f"{generate_text(rng, 60)}. You stupid idiot. {generate_text(rng, 60)}"
        for _ in TOXIC
    ]
    return [
        *good,
        *junk,
        *toxic,
        good[0],
        f"{good[1]} and more",
        f"{generate_text(rng, 120)} ann@mail.example",
    ]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, None, "web", len(text)) for doc_id, text in enumerate(texts)]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(COPY)
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    make_df(spark, rows, schema).write.parquet(str(path / "documents.parquet"))
    make_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_output_is_filtered_deduplicated_and_free_of_personal_data(
    spark, texts, folder
):
    chunks = decode_ids(
        corpus_pipeline.run(spark, folder),
        read_ranks(vocabulary_path(PACKING_VOCABULARY)),
    )
    decoded_by_id: dict[int, bytes] = {}
    for chunk in chunks.orderBy("doc_id", "start").collect():
        decoded_by_id[chunk.doc_id] = (
            decoded_by_id.get(chunk.doc_id, b"") + chunk.decoded
        )
    expected = {
        doc_id: texts[doc_id].replace("ann@mail.example", "[EMAIL]")
        for doc_id in (*GOOD, LETTER)
    }
    assert {
        doc_id: decoded[:-1].decode() for doc_id, decoded in decoded_by_id.items()
    } == expected


def test_resumed_run_repeats_only_incomplete_stages(
    spark, folder, tmp_path, monkeypatch
):
    executed_stages = []

    def make_filter_stage(name: str, condition: str) -> tuple:
        return name, lambda spark, docs, folder: executed_stages.append(
            name
        ) or docs.filter(condition)

    def fail_on_second_stage(spark, path: str) -> None:
        if "/even/" in path:
            raise Stopped(path)
        set_marker(spark, path)

    low = make_filter_stage("low", "doc_id < 10")
    even = make_filter_stage("even", "doc_id % 2 = 0")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("martwright.llm.stages.set_marker", fail_on_second_stage)
        run_stages(spark, [low, even], folder, str(tmp_path))
    assert [
        table.count()
        for table in run_stages(spark, [low, even], folder, str(tmp_path)).values()
    ] == [10, 5]
    assert executed_stages == ["low", "even", "even"]
    assert (
        run_stages(spark, [even], folder, str(tmp_path))["even"].count()
        == LETTER // 2 + 1
    )


def test_sanitisation_updates_n_chars(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sanitised = corpus_pipeline.remove_personal_data(spark, docs, folder)
    assert (
        sanitised.dtypes == docs.dtypes
        and sanitised.filter("n_chars != length(text)").isEmpty()
    )
    assert [row.doc_id for row in sanitised.exceptAll(docs).collect()] == [LETTER]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "name, apply_stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_every_stage_handles_edge_case_and_empty_input(
    spark, folder, rows, name, apply_stage
):
    docs = stage(with_conflicting_columns(make_documents(spark, rows)))
    result = apply_stage(spark, docs, folder)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert {row.doc_id for row in result.collect()} == {doc_id for doc_id, _ in rows}
