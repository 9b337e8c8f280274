import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_ids_and_texts,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstream.scratch import truncate_lineage

CLEAN_DOCS = [(doc_id, generate_prose(doc_id, 100)) for doc_id in range(100)]
# The insult is synthetic test data.
TOXIC_DOCS = [
    (doc_id, f"{generate_prose(doc_id, 100)} idiot") for doc_id in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, replace_random_words(CLEAN_DOCS[1][1], 0, 1)),
]
BENCHMARK_ITEM = generate_prose("item", 30)
CONTAMINATED_DOCS = [(300, f"{generate_prose('leak', 90)} {BENCHMARK_ITEM}")]
# German makes up 20% of the English and German tokens, against a target share of 28%.
GERMAN_DOCS = [
    (doc_id, generate_prose(doc_id, 100, "ung keit ver sch ein ach"))
    for doc_id in range(400, 500)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    toxic_labels = pa.array([int(doc_id >= 100) for doc_id in range(125)], pa.int32())
    pq.write_table(
        pa.table({"doc_id": range(125), "toxic": toxic_labels}),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    pq.write_table(
        pa.table(list(zip(*CLEAN_DOCS, *TOXIC_DOCS)), ["doc_id", "text"]),
        corpus_dir / "documents.parquet",
    )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    docs = documents(
        spark,
        CLEAN_DOCS
        + GERMAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_rows(),
    )
    docs = docs.withColumn(
        "lang", F.when(F.col("doc_id") < 400, "en").when(F.col("doc_id") < 9000, "de")
    )
    outputs = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = truncate_lineage(stage(spark, docs, data_dir))
        outputs[name] = collect_ids_and_texts(docs)
    assert outputs["toxicity"] == sort_rows(
        CLEAN_DOCS
        + GERMAN_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + make_edge_case_rows()
    )
    assert outputs["jaccard_join"] == sort_rows(
        {*CLEAN_DOCS, *GERMAN_DOCS, *CONTAMINATED_DOCS, *make_edge_case_rows()}
    )
    assert outputs["decontamination"] == sort_rows(
        {*CLEAN_DOCS, *GERMAN_DOCS, *make_edge_case_rows()}
    )
    assert set(outputs["mixing"]) < set(outputs["decontamination"])
    assert (
        55 < len({*outputs["mixing"]} & {*CLEAN_DOCS}) < 80
        and len({*outputs["mixing"]} & {*GERMAN_DOCS}) >= 98
    )
    assert outputs["sharding"] == outputs["mixing"] and docs.columns == [
        *columns,
        "shard",
    ]


def test_run_deletes_temporary_tables_and_does_not_downsample_single_domain(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillstream.scratch.shared_folder", lambda _: tmp_path)
    assert sort_rows(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "text").collect()
    ) == sort_rows(CLEAN_DOCS)
    assert len(list(tmp_path.glob("tillstream/*"))) == 1


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pa.table({"text": pa.array([], pa.string())}), tmp_path / f"{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
    ]
