"""Test the pipeline end to end on a synthetic corpus with known cases. The insult is a made-up word."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, generate_text
from tests.support import get_file_mtimes, stopping_at, read_output_table

SCHEMA = "doc_id bigint, text string, source string"
BENCHMARK_PASSAGE = generate_text(30, "benchmark")


def write_corpus(spark, data_dir, rows):
    tables = {
        "documents": documents(spark, rows, SCHEMA),
        "labels": documents(
            spark,
            [(n, int(n >= 200)) for n in range(0, 260, 2)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": documents(
            spark, [(1, BENCHMARK_PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_consumes_previous_output_and_interrupted_run_resumes(
    spark, tmp_path
):
    clean = [(n, generate_text(80, n), ["a", "b", None][n % 3]) for n in range(200)]
    toxic = [
        (n, f"{generate_text(40, n)} grolx {generate_text(40, -n)}", "a")
        for n in range(200, 260)
    ]
    duplicates = [(300, clean[5][1], "b"), (301, clean[6][1] + " more", "a"), clean[7]]
    contaminated = [(400, f"{generate_text(90, 400)} {BENCHMARK_PASSAGE}", "b")]
    edge_cases = [(*row, "a") for row in edge_case_rows() if len(row[1] or "") < 10**5]
    data_dir = write_corpus(
        spark,
        tmp_path / "in",
        [*clean, *toxic, *duplicates, *contaminated, *edge_cases],
    )
    output_dir = tmp_path / "out"
    with stopping_at("decontamination"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    mtimes_before_resume = get_file_mtimes(output_dir)
    tokens_df = corpus_pipeline.run(spark, data_dir, output_dir)
    assert (
        mtimes_before_resume
        and mtimes_before_resume.items() <= get_file_mtimes(output_dir).items()
    )

    def read_stage_rows(stage):
        df = read_output_table(spark, output_dir / stage)
        assert df.columns == documents(spark, [], SCHEMA).columns
        return Counter(row[:3] for row in df.collect())

    assert read_stage_rows("toxicity") == Counter(
        [*clean, *duplicates, *contaminated, *edge_cases]
    )
    assert read_stage_rows("near_dedup") == Counter(
        {*clean, *contaminated, *edge_cases}
    )
    assert read_stage_rows("decontamination") == Counter({*clean, *edge_cases})
    mixed = list(read_stage_rows("source_mixing").elements())
    source_counts = Counter(
        source for doc_id, _, source in mixed if doc_id in range(200)
    )
    assert [source_counts[source] for source in ("a", "b", None)] == pytest.approx(
        [200 / 6, 200 / 3, 100], abs=1.5
    )
    assert Counter(row.doc_id for row in tokens_df.collect()) == Counter(
        row[0] for row in mixed
    )
    assert list(output_dir.glob("tokens/v1/files/*.ids"))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
