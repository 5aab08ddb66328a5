"""Tests that token files contain exactly the IDs produced by tokenizing each full text."""

import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from tellerflow.llm import tokenizing
from tellerflow.llm.queries import BYTE_LEVEL_TOKENIZER, token_file_checksums
from tellerflow.llm.token_files import read_token_files, write_token_files
from tellerflow.llm.token_format import (
    DOCUMENT_DTYPE,
    PlaneLayout,
    TokenFileReader,
    TokenFileWriter,
)
from tellerflow.llm.tokenizing import CachingTokenizer, vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

SNIPPETS = [
    *"a Z7.,!?'-\n\t\r\x0b\x1céß×漢\U0001f600\u0085  　",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(BYTE_LEVEL_TOKENIZER)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_splitting_and_caching_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHED_PARTS", 3000)
    tokenizer_json = vocabulary_file(name).read_text(encoding="utf-8")
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    caching_tokenizer = CachingTokenizer(tokenizer_json)
    for count in (1000, 1000, 0, 1000):
        texts = [
            "",
            *(
                "".join(rng.choices(SNIPPETS, k=rng.randrange(30)))
                for _ in range(count)
            ),
        ]
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert caching_tokenizer.encode(pa.array(texts)).to_pylist() == expected


def written(ids: np.ndarray, layout: PlaneLayout) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, layout)
    for doc_id, chunk in enumerate(np.array_split(ids, 3)):
        writer.append(np.array([(doc_id, True, len(chunk))], DOCUMENT_DTYPE), chunk)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 26, 45])
def test_any_token_range_round_trips(plane_bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count)
    reader = TokenFileReader(pa.BufferReader(written(ids, PlaneLayout(13, plane_bits))))
    for stop in range(count + 1):
        assert all(
            np.array_equal(reader.ids(start, stop), ids[start:stop])
            for start in range(stop + 1)
        )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_unused_high_planes_add_negligible_file_size(plane_bits):
    ids = np.random.default_rng(0).integers(0, 2**12, 200_000)
    assert written(ids, PlaneLayout(plane_bits=plane_bits)).size < 1.53 * len(ids)


def test_detects_truncated_and_corrupted_files():
    # The file is corrupted on purpose.
    content = bytearray(
        written(np.random.default_rng(0).integers(0, 2**16, 1000), PlaneLayout())
    )
    with pytest.raises(ValueError):
        TokenFileReader(pa.BufferReader(content[:-1]))
    content[100] ^= 1
    with pytest.raises(zstandard.ZstdError):
        TokenFileReader(pa.BufferReader(content)).ids(0, 1)


def test_edge_case_rows_round_trip_in_order_ignoring_failed_attempt_files(
    spark, folder, plain_ids
):
    long_text = " ".join(generate_words(random.Random(2), 30_000))
    output_dir = folder / "a folder 100%"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, long_text),
        (None, "no id"),
        (3, "x"),
        (3, "again"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs_df,
        output_dir,
        vocabulary_file(BYTE_LEVEL_TOKENIZER),
        2,
        PlaneLayout(1000),
        file_ids=1,
    )
    shutil.copy(
        next(Path(output_dir.path).glob("*.tokens")),
        Path(output_dir.path, "00000000-000000-failed.tokens"),
    )

    actual = read_token_files(output_dir).orderBy("start").collect()
    doc_tokens = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ]
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert sorted(doc_tokens, key=str) == sorted(
        ((doc_id, plain_ids(text)) for doc_id, text in rows), key=str
    )
    assert [row.start + row.n_tokens for row in actual] == np.cumsum(
        [len(ids) for _, ids in doc_tokens]
    ).tolist()


def test_checksums_match_reference_on_sample_corpus(spark, data_dir, plain_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(plain_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(token_file_checksums(spark, data_dir).collect()) == expected
