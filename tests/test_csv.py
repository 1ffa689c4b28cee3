"""Tests for reading CSV uploads and writing CSV exports. All malformed CSV text is synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spendlens.functions import csv_text
from spendlens.operators import cleaning, uploads
from spendlens.plans.inputs import load_uploaded_files
from spendlens.sources.csv_files import read_csv, read_ledger_csv, write_csv
from spendlens.sources.storage import Folder, materialize, create_small_dataframe
from tests.support import assert_same_rows, column, collect_as_dicts

HEADER = "date,description,amount,category"


def parse_csv_texts(spark, texts):
    return uploads.parse_files(
        create_small_dataframe(spark, enumerate(texts), "file_id long, csv_text string")
    )


def parse_rfc4180(text):
    """Parse RFC 4180 CSV text into records, one character at a time. Return None if it is malformed."""
    records = []
    fields = []
    value = ""
    state = "start"
    pos = 0
    while pos <= len(text):
        char = text[pos : pos + 1]
        if state == "quoted":
            if not char:
                return None
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"':
            if state == "plain":
                return None
            state, value = "quoted", value + '"' * (state == "closed")
        elif char == ",":
            fields = [*fields, value]
            value = ""
            state = "start"
        elif char in ("", "\n"):
            if fields or state != "start":
                records.append([*fields, value])
            fields, value, state = [], "", "start"
        elif not text.startswith("\r\n", pos):
            if state == "closed":
                return None
            state, value = "plain", value + char
        pos += 1
    return records


def test_parsing_matches_strict_reference_parser_on_random_input(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        " ",
        "é🎁",
        "\\",
        ",",
        ",",
        '"',
        '""',
        '"x,\n"',
        "\n",
        "\r\n",
        "\r",
    ]
    texts = [
        f"{HEADER}\n" + "".join(rng.choices(fragments, k=rng.randrange(9)))
        for _ in range(3000)
    ]
    seen_statuses = set()
    fields = F.transform("records", csv_text.split_fields)
    for file in collect_as_dicts(
        parse_csv_texts(spark, texts).withColumn("records", fields)
    ):
        reference_records = parse_rfc4180(texts[file["file_id"]])
        if reference_records is None:
            expected = ("bad_quoting", None)
        elif max(map(len, reference_records)) > 4:
            expected = ("too_many_fields", None)
        else:
            expected = ("accepted", reference_records[1:])
        assert (file["status"], file["records"]) == expected, repr(
            texts[file["file_id"]]
        )
        seen_statuses.add(file["status"])
    assert len(seen_statuses) == 3


def test_status_reports_first_failed_check(spark):
    cases = {
        None: "empty",
        "\ufeff\n\r\n": "empty",
        'date\n1,2,"3': "bad_quoting",
        "date\n1,2": "missing_column",
        f" {HEADER}": "missing_column",
        f"{HEADER}\n1,2,3,4,": "too_many_fields",
        f"\ufeff{HEADER}": "accepted",
    }
    report_df = uploads.build_validation_report(parse_csv_texts(spark, cases))
    assert column(report_df, "status", by="file_id") == list(cases.values())
    assert column(report_df, "raw_rows", by="file_id") == [None] * 6 + [0]


def test_large_file_with_long_field_is_not_truncated(spark):
    long_field = 'ab""\n' * 50_000
    records = [
        f'2025-01-01,"{long_field}",1,Food',
        *[f"2025-01-01,S{n},1,Food" for n in range(30_000)],
    ]
    records_df = uploads.extract_raw_records(
        parse_csv_texts(spark, ["\r\n".join([HEADER, *records])])
    )
    descriptions = column(records_df, "description", by="record_no")
    assert descriptions == ['ab"\n' * 50_000, *[f"S{n}" for n in range(30_000)]]


def test_reading_files_in_splits_matches_whole_file_parsing(spark, tmp_path, settings):
    rng = random.Random(4)
    fields = ["a", "é🎁", '"x,\n""y""\r\n"', '""', '"\n"', "\ufeff", "b\rc"]
    body = "".join(
        ",".join(rng.choices(fields, k=4)) + rng.choice(["\n", "\r\n", "\n\n"])
        for _ in range(150)
    )
    valid_csv = f"{HEADER}\n{body}"
    long_field = '1,"' + 'ab""\n' * 900 + '",2,3\n'
    texts = [
        valid_csv,
        f"\ufeff{valid_csv}{long_field}last\r",
        "\n" * 1500 + valid_csv,
        f"\ufeff{valid_csv}1,2,3,4,5",
        f'{valid_csv}"cut',
    ]
    texts += [
        f'{HEADER}\na"b\n{body}c"d\n',
        f"date\n{body}",
        "\ufeff",
        "\ufeff\n",
        HEADER,
    ]
    for ledger_id, text in enumerate(texts):
        (tmp_path / f"ledger_id={ledger_id}").mkdir()
        (tmp_path / f"ledger_id={ledger_id}" / "my export.CSV").write_bytes(
            text.encode()
        )
    unsplit_df = parse_csv_texts(spark, texts).withColumn("ledger_id", F.col("file_id"))
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    splits_df = materialize(load_uploaded_files(spark, None, str(tmp_path)))
    settings({"spark.sql.files.maxPartitionBytes": "128m"})

    assert splits_df.agg(F.max(F.array_size("records"))).first()[0] < 75
    expected_df = uploads.extract_raw_records(unsplit_df).drop("file_id")
    assert_same_rows(
        uploads.extract_raw_records(splits_df).select(expected_df.columns), expected_df
    )
    rejected = {}
    for split in uploads.rejected_files(splits_df).orderBy("part_no").collect():
        rejected[split.ledger_id, split.reason] = (
            rejected.get((split.ledger_id, split.reason), "") + split.csv_text
        )
    assert rejected == {
        (file.ledger_id, file.reason): file.csv_text
        for file in uploads.rejected_files(unsplit_df).collect()
    }
    assert len(rejected) == 6


def test_write_csv_round_trip(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "🎁",
        "\ufeff",
        "\0",
    ]
    texts = [
        None,
        "\0",
        *["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(1000)],
    ]
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    df = create_small_dataframe(
        spark,
        [(t, timestamp, t) for t in texts],
        "a string, at timestamp_ntz, b string",
    )
    assert_same_rows(write_csv(df, Folder(spark, tmp_path), "export"), df)


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_export_without_ids_loads_as_single_ledger_with_generated_ids(
    spark, tmp_path, settings, gap
):
    settings({"spark.sql.files.maxPartitionBytes": "40"})
    export_path = tmp_path / "transactions.csv"
    export_path.write_text(
        f'{HEADER}\n2025-1-2,"A,{gap}""B""",3,food\n2025-1-2,C,4,NA\n2025-1-3,D,5,gas\n'
    )
    clean_df = cleaning.clean(read_ledger_csv(spark, str(export_path)))
    assert column(clean_df, "description") == [f'A,{gap}"B"', "D"]
    assert column(clean_df, "ledger_id") == [0, 0]


def test_read_csv_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,amount\n2025-01-01,5\n")
    (tmp_path / "b.csv").write_text("amount,date\n5,2025-01-01\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path)).collect()
