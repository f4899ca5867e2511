"""Tests for the end-to-end pipeline and for queries on empty tables. The insult is made up."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pricetrail.llm import queries
from tests.llm.corpora import replace_random_words, generate_text

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
TABLE_NAMES = ("documents", "labels", "benchmark", "pages", "embeddings")


@pytest.fixture(scope="module")
def blank_folder(tmp_path_factory, small_folder):
    folder = tmp_path_factory.mktemp("blank")
    for name in TABLE_NAMES:
        schema = pq.read_schema(f"{small_folder}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def test_applies_each_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    benchmark_text = generate_text(25, "item")
    texts = {n: generate_text(80, n) for n in range(200)}
    toxic_ids = set(range(0, 200, 9))
    texts |= {n: f"{texts[n]} vexorth, vexorth!" for n in toxic_ids}
    texts |= {
        300: texts[1],
        301: replace_random_words(texts[1], 1, 0),
        302: f"{generate_text(90, 302)} {benchmark_text}",
    }
    texts |= {
        303: None,
        304: "",
        None: generate_text(30, "nameless"),
        305: generate_text(20_000, 305),
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "source": n and f"s{n % 4}",
            "n_chars": None,
            "row": "extra",
        }
        for n, text in [*texts.items(), (2, texts[2])]
        if n != 0
    ]
    tables = {
        "documents": rows,
        "labels": [{"doc_id": n, "toxic": int(n in toxic_ids)} for n in range(120)],
        "benchmark": [{"item_id": 0, "text": benchmark_text}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")

    final_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    stage_outputs = {
        name: pq.read_table(tmp_path / "work" / name) for name in STAGE_NAMES
    }
    id_counts = {
        name: Counter(table["doc_id"].to_pylist())
        for name, table in stage_outputs.items()
    }
    assert all(
        stage_outputs[name].column_names == list(rows[0]) for name in STAGE_NAMES[:-1]
    )
    assert set(id_counts["toxicity"]) == set(texts) - toxic_ids
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == {
        2: 1,
        300: 1,
        301: 1,
    }
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == {302: 1}
    words_before, words_after = (
        sum(
            len((text or "").split())
            for text in stage_outputs[name]["text"].to_pylist()
        )
        for name in ("decontamination", "mixing")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.01)
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["sharding"] == id_counts["mixing"]
    assert set(stage_outputs["sharding"]["shard"].to_pylist()) == set(range(40))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    resumed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    assert resumed_df.count() == final_df.count()


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.line_dedup,
        queries.licence_scan,
        queries.token_files,
        queries.page_text,
        queries.toxicity_grades,
        queries.nearest_neighbours,
    ],
    ids=lambda query: query.__name__,
)
def test_returns_no_rows_for_empty_tables(spark, blank_folder, query):
    assert query(spark, blank_folder).collect() == []
