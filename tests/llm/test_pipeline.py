"""Test the pipeline on injected cases, and every job and stage on edge-case and empty tables."""

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lastleg.llm import jobs
from lastleg.llm.corpus import read_corpus
from lastleg.operators.lineage import written
from lastleg.registry import get_area_jobs
from tests.llm.support import (
    BENCHMARK,
    DOCUMENTS,
    PAGES,
    apply_random_edits,
    generate_text,
)
from tests.support import make_arrow_table

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SCHEMAS = {
    "documents": DOCUMENTS,
    "pages": PAGES,
    "benchmark": BENCHMARK,
    "labels": "doc_id bigint, quality int",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key listed_key count language label score kept spans span words value host path rule "
    "verdict text_key form block set_id node group held_out entry sample n_words _word _bits"
).split()
STAGES = dict(corpus_pipeline.STAGES)


def write_corpus(data_dir, extra_columns=(), **tables):
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 400) for _ in range(60)]
    benchmark_text = generate_text(rng, 30)
    # The password is a dummy test value.
    injected_texts = {
        100: "too short",
        101: clean_texts[0],
        102: " ".join(apply_random_edits(rng, clean_texts[1].split(), 3)),
        103: f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 200)}",
        104: f"{generate_text(rng, 900)} password=madeup1234 the end",
    }
    rows = [
        (i, text, "en", "web", len(text))
        for i, text in [*enumerate(clean_texts), *injected_texts.items()]
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    stage_outputs = []
    remaining_ids = {row[0] for row in rows}

    def capture_stage_output(df):
        stage_outputs.append(written(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "written", capture_stage_output)
    packed_df = corpus_pipeline.run(spark, data_dir)
    for docs, removed_ids in zip(stage_outputs, [{100}, {101, 102}, {103}, set()]):
        assert docs.dtypes == read_corpus(spark, data_dir, "documents").dtypes
        remaining_ids -= removed_ids
        assert sorted(row.doc_id for row in docs.collect()) == sorted(remaining_ids)
    *unchanged_rows, masked_row = stage_outputs[-2].sort("doc_id").collect()
    assert unchanged_rows == rows[:60]
    assert masked_row.text.endswith(" [secret] the end") and masked_row.n_chars == len(
        masked_row.text
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


def test_packs_one_copy_of_heavily_duplicated_clean_text(spark, tmp_path):
    rng = random.Random(3)
    clean_texts = [generate_text(rng, 100) for _ in range(7000)]
    rows = [
        (i, text, "en", "web", len(text))
        for i, text in enumerate(clean_texts + [clean_texts[0]] * 2000)
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[(1, generate_text(rng, 30))]
    )
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()}
    assert {i for i in packed_ids if rows[i][1] == clean_texts[0]} == {0}


def make_edge_case_tables():
    rng = random.Random(2)
    duplicate_text = generate_text(rng, 80)
    long_text = generate_text(rng, 250_000)
    texts = [
        None,
        "",
        " \n",
        "\x00",
        "🛵",
        long_text,
        "x" * 20_000,
        duplicate_text,
        duplicate_text,
    ]
    docs = [
        (i, text, rng.choice(["en", None]), None, None) for i, text in enumerate(texts)
    ]
    docs += [
        docs[-1],
        (None, duplicate_text, "en", "web", 1),
        (7, generate_text(rng, 70), "de", "", -1),
        (None,) * 5,
    ]
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "http://a.net/", f"<p>{long_text}"),
        (3, "://", "<"),
        (3, "://", "<"),
    ]
    return {
        "documents": docs,
        "pages": pages,
        "labels": [
            (i, rng.choice([0, 1, None])) for i in (0, 1, 2, 3, 4, 7, 8, 8, None)
        ],
        "benchmark": [
            (None, None),
            (1, ""),
            (2, duplicate_text[:150]),
            (2, duplicate_text[:150]),
            (None, long_text[:9000]),
        ],
    }


EDGE_CASE_TABLES = make_edge_case_tables()
CASES = [
    (data, "job", name) for data in ("odd", "empty") for name in get_area_jobs("llm")
]
CASES += [(data, "stage", name) for data in ("odd", "empty") for name in STAGES]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), CONFLICTING_COLUMNS, **EDGE_CASE_TABLES
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), CONFLICTING_COLUMNS),
    }

    def run_case(data, kind, name):
        session = spark.newSession()
        data_dir = data_dirs[data]
        if kind == "job":
            result = getattr(jobs, name)(session, data_dir)
        else:
            result = STAGES[name](
                session, read_corpus(session, data_dir, "documents"), data_dir
            )
        return result.columns, result.collect()

    tests = [
        t for t in request.session.items if t.function is test_odd_and_empty_tables
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        tuple(t.callspec.params.values()): pool.submit(run_case, **t.callspec.params)
        for t in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data, kind, name", CASES)
def test_odd_and_empty_tables(results, data, kind, name):
    columns, rows = results[data, kind, name].result()
    assert len(set(columns)) == len(columns)
    if data == "empty":
        assert rows == []
    elif name == "sequence_packing":
        assert sum(row.piece_no == 0 for row in rows) == sum(
            bool(doc[1]) for doc in EDGE_CASE_TABLES["documents"]
        )
    elif kind == "job":
        assert len(rows) == len(
            EDGE_CASE_TABLES["pages" if "page_id" in columns else "documents"]
        )
        assert not any(value == "extra" for row in rows for value in row)
    else:
        assert columns[5:] == CONFLICTING_COLUMNS and {row[5:] for row in rows} == {
            ("extra",) * len(CONFLICTING_COLUMNS)
        }
        assert {row[:4] for row in rows} <= {
            doc[:4] for doc in EDGE_CASE_TABLES["documents"]
        }
