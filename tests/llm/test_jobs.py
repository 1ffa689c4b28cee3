"""Test the jobs on realistic tables against their reference SQL or held-out labels."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlens.llm import jobs, sql
from tests.llm.support import documents
from tests.support import assert_same_rows

SQL_NAME_BY_JOB = {
    jobs.context_mixing_scores: "word_frequency_scores",
    jobs.content_addressed_archive: "archived_records",
    jobs.benchmark_overlap: "benchmark_overlap",
    jobs.hamming_neighbors: "hamming_neighbors",
    jobs.near_duplicate_groups: "near_duplicate_groups",
}


def tables(scale):
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@pytest.fixture(scope="module")
def database():
    conn = duckdb.connect()
    data_dir = tables("sf0.001")
    for name in "documents", "benchmark", "pages", "embeddings":
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
    ids = pq.read_table(data_dir / "documents.parquet")["doc_id"].to_pylist()
    conn.register(
        "held_out_ids",
        pa.table({"doc_id": [n for n in ids if zlib.crc32(b"%d" % n) % 7 == 2]}),
    )
    return conn


@pytest.mark.parametrize("job", SQL_NAME_BY_JOB)
def test_job_matches_reference_sql(spark, database, job):
    cursor = database.execute(sql.statement(SQL_NAME_BY_JOB[job]))
    columns = [column[0] for column in cursor.description]
    expected = [dict(zip(columns, row)) for row in cursor.fetchall()]
    assert expected, "an empty result would prove nothing"
    assert_same_rows(job(spark, str(tables("sf0.001"))).select(columns), expected)


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark,
):
    data_dir = str(tables("sf0.1"))
    scored_df = jobs.toxicity_scores(spark, data_dir).join(
        jobs.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] > 0.85 and flag_rate_by_label[0] < 0.005


def test_pii_spans_are_counted_and_sorted_by_start_and_kind(spark, tmp_path):
    # The email address, numbers and password are fake test data.
    text = "é 10.0.0.1@example.org, 4242 4242 4242 4242 or +49 301 2345678 password=3fa9c2d47be1058a6c"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pattern_spans = "email:2:22,ip:2:10,card:24:43,phone:47:62"
    assert sorted(jobs.personal_data_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            1,
            1,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},secret:72:90",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
