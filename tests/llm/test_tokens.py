"""Test encoding against the tokenizers library and token files by exact round trips."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from spendlens.llm import token_store
from spendlens.llm.token_format import Layout, TokenReader, TokenWriter
from spendlens.llm.tokenizing import Encoder, is_word_level
from spendlens.sources.storage import Folder
from tests.llm.support import (
    documents,
    edge_case_rows,
    sort_rows,
    generate_text,
    get_tokenizer_path,
)


def reference_token_ids(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write(path, ids, layout):
    with TokenWriter(str(path), layout) as writer:
        for chunk in np.array_split(ids, 7):
            writer.append(chunk)
    return str(path)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizers_library(name, by_word):
    rng = random.Random(11)
    edge_cases = [
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "e\u0301",
        "\u0301",
        "İ",
        "ΟΔΟΣ",
        "旅",
        "🎁",
        "\u2003",
    ]
    fragments = [
        *map(chr, range(256)),
        *edge_cases * 3,
        *["The", "word", ".", ",", "?!", " ", " ", "\n"] * 20,
    ]
    texts = [
        None,
        *["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)],
    ]
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, remembered_words=500)
    column = pa.array(texts)
    assert is_word_level(tokenizer_json) == by_word
    encoded = [
        ids
        for start in range(0, len(texts), 1000)
        for ids in encoder.encode(column[start:][:1000]).to_pylist()
    ]
    assert encoded == reference_token_ids(texts, name)


@pytest.mark.parametrize("count", [0, 1, 100, 1003])
@pytest.mark.parametrize(
    "layout",
    [Layout(100, 4, 8), Layout(100, 4, 1), Layout(33, 2, 1), Layout(5000, 1, 8)],
)
def test_token_file_round_trips_arbitrary_ranges(tmp_path, layout, count):
    rng = np.random.default_rng(count)
    ids = rng.integers(0, 256**layout.id_bytes, count, np.uint32)
    with TokenReader(write(tmp_path / "a b%20.ids", ids, layout)) as reader:
        assert (reader.count, reader.layout) == (count, layout)
        for start, stop in [
            (0, count),
            *np.sort(rng.integers(0, count + 1, (20, 2))).tolist(),
        ]:
            assert reader.read(start, stop - start).tolist() == ids[start:stop].tolist()
        with pytest.raises(IndexError):
            reader.read(count, 1)


def test_unused_bit_planes_add_little_overhead_and_corruption_is_detected(tmp_path):
    path = tmp_path / "small.ids"
    write(
        path,
        np.random.default_rng(0).integers(0, 8, 80_000, np.uint32),
        Layout(plane_bits=1),
    )
    content = path.read_bytes()
    assert len(content) < 1.05 * 80_000 * 3 / 8
    # Flip one bit to deliberately corrupt the file.
    path.write_bytes(content[:500] + bytes([content[500] ^ 1]) + content[501:])
    with TokenReader(str(path)) as reader, pytest.raises(zstandard.ZstdError):
        reader.read(0, 1)
    with pytest.raises(ValueError, match="does not fit"):
        write(path, np.array([1, 70_000]), Layout(1, id_bytes=2))
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(str(path))


def test_corpus_round_trips_in_doc_id_order_and_ignores_orphaned_files(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        *[(n * 37 % 101 - 50, generate_text(n, n)) for n in range(101)],
    ]
    folder = Folder(spark, tmp_path)
    token_store.write_tokens(
        documents(spark, rows), folder, get_tokenizer_path(), 1, Layout(block_ids=1000)
    )
    (tmp_path / "tokens" / "v1" / "files" / "00000000-abandoned.ids").write_bytes(
        b"half a file"
    )
    index_df = token_store.document_index(folder)
    actual = token_store.read_tokens(index_df).orderBy("start").collect()
    expected = [
        (row[0], [*ids, 1])
        for row, ids in zip(rows, reference_token_ids([text for _, text in rows]))
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )
    checksums = [(*row[:3], zlib.crc32(np.array(row.ids, "<u4"))) for row in actual]
    assert sort_rows(token_store.read_checksums(index_df).collect()) == sort_rows(
        checksums
    )


def test_files_sorted_by_name_concatenate_to_full_corpus(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [generate_text(20, n) for n in range(40)]
    folder = Folder(spark, tmp_path)
    token_store.write_tokens(
        documents(spark, enumerate(texts)), folder, get_tokenizer_path(), 70_000
    )
    files, ids = sorted(tmp_path.glob("tokens/v1/files/*")), []
    for path in files:
        with TokenReader(str(path)) as reader:
            ids += reader.read(0, reader.count).tolist()
    assert len(files) > 1 and ids == [
        token for tokens in reference_token_ids(texts) for token in (*tokens, 70_000)
    ]
    eos_positions = sorted(
        row.start + row.n_tokens - 1
        for row in token_store.document_index(folder).collect()
    )
    assert eos_positions == [
        position for position, token in enumerate(ids) if token == 70_000
    ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    token_store.write_tokens(
        documents(spark, []), Folder(spark, tmp_path), get_tokenizer_path(), 1
    )
    assert token_store.read_tokens(
        token_store.document_index(Folder(spark, tmp_path))
    ).isEmpty()
