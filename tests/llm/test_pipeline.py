"""Test the pipeline on a small corpus that covers every stage. The toxic term is synthetic."""

import pytest

import corpus_pipeline
from stockloom.sources.scratch import materialize_as_parquet
from tests.helpers import make_df, collect_sorted
from tests.llm.corpus import replace_random_words, generate_text, with_extra_columns

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = {
    n: generate_text(n, 150, ("south", "north")[n % 2]) for n in range(80)
} | {80: generate_text(80, 20_000)}
DROPPED_DOCS_BY_STAGE = {
    "language_id": {100: None, 101: "", 102: "12345", 103: "漢字"},
    "toxicity": {
        n: replace_random_words(generate_text(n, 150), n, 4, "zonk")
        for n in range(200, 220)
    },
    "near_dedup": {300: CLEAN_DOCS[0], 301: replace_random_words(CLEAN_DOCS[2], 0, 1)},
    "decontamination": {400: f"{generate_text(400, 90)} {BENCHMARK_ITEM}"},
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = CLEAN_DOCS | {
        n: text for cases in DROPPED_DOCS_BY_STAGE.values() for n, text in cases.items()
    }
    docs = [
        (n, text, ("south", "north")[n % 2] if n < 80 else None)
        for n, text in texts.items()
    ]
    docs = make_df(spark, "doc_id long, text string, lang string", docs + docs[5:6])
    labels = [(n, int(n in DROPPED_DOCS_BY_STAGE["toxicity"])) for n in texts]
    tables = {
        "documents": with_extra_columns(
            docs, "score", "rejected", "predicted", "row", "id", "length"
        ),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)]),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs_df = set(collect_sorted(docs_df)), materialize_as_parquet(
            stage(spark, docs_df, corpus_dir), name
        )
        assert set(collect_sorted(docs_df)) == {
            row for row in input_rows if row[0] not in DROPPED_DOCS_BY_STAGE[name]
        }
    assert docs_df.count() == len(CLEAN_DOCS)


def test_run_packs_clean_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted(packed_df.filter("piece = 0"), "doc_id") == list(
        zip(CLEAN_DOCS)
    )
    assert packed_df.filter(
        "octet_length(ids) != 2 * length OR offset + length > 4096"
    ).isEmpty()


def test_every_stage_handles_empty_input(spark, corpus_dir):
    empty_df = materialize_as_parquet(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0), "nothing"
    )
    assert all(
        stage(spark, empty_df, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )
