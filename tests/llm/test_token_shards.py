import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm import token_shards
from footfall.llm.jobs import TOKENIZER_FILE, token_export
from footfall.llm.plane_files import Layout, PlaneFile, write_plane_file
from footfall.llm.token_shards import read_token_shards, write_token_shards


def get_tokenizer_path(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_reference_encoding(rows, tokenizer_file=TOKENIZER_FILE, eos_token_id=1):
    """Yield (doc_id, start, n_tokens, ids) rows by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    offset = 0
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_token_id,
        ]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@pytest.mark.parametrize("count", [0, 1, 99, 100, 101, 1_234])
@pytest.mark.parametrize(
    ("id_bits", "plane_bits"), [(16, 8), (17, 8), (32, 8), (3, 1), (32, 1)]
)
def test_plane_file_round_trips_arbitrary_ranges(tmp_path, count, id_bits, plane_bits):
    rng = np.random.default_rng(count)
    path = str(tmp_path / "ids")
    ids = rng.integers(0, 2**id_bits, count, np.uint32)
    write_plane_file(path, np.array_split(ids, 7), Layout(100, id_bits, plane_bits))
    with PlaneFile(path) as file:
        assert len(file) == count
        for start, stop in [
            (0, count),
            *np.sort(rng.integers(0, count + 1, (20, 2))).tolist(),
        ]:
            assert file.read(start, stop).tolist() == ids[start:stop].tolist()


def test_rejects_oversized_ids_truncated_files_and_out_of_bounds_reads(tmp_path):
    path = tmp_path / "ids"
    with pytest.raises(ValueError, match="more than 8 bits"):
        write_plane_file(str(path), [np.array([256], np.uint32)], Layout(id_bits=8))
    write_plane_file(str(path), [np.arange(50, dtype=np.uint32)], Layout())
    with PlaneFile(str(path)) as file, pytest.raises(IndexError):
        file.read(0, 51)
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="not a complete"):
        PlaneFile(str(path))


def test_sample_export_matches_reference_encoding(
    spark, shop_data, sample_texts, folder
):
    report = sorted(token_export(spark, shop_data, folder).collect())
    assert report == [
        (*row[:3], zlib.crc32(row[3]))
        for row in compute_reference_encoding(sample_texts.items())
    ]
    stored_bytes = sum(file.stat().st_size for file in Path(folder, "planes").iterdir())
    assert stored_bytes < 1.7 * sum(row.n_tokens for row in report)


@pytest.mark.parametrize(
    ("name", "by_word", "plane_bits"),
    [(TOKENIZER_FILE, True, 8), ("byte_bpe_50k.json", False, 1)],
)
def test_handles_nulls_duplicates_special_characters_and_long_texts(
    spark, corpus, prose, folder, name, by_word, plane_bits
):
    fragments = [
        *" \t\n\x0b\x0c\x1c\x85\xa0\0́'ΣİßA9.😀中",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(8)
    rows = [
        (n * 10**15, "".join(rng.choices(fragments, k=25))) for n in range(-200, 200)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "lost"),
        (4, prose(60_000)),
    ]
    options = {
        "by_word": by_word,
        "plane_bits": plane_bits,
        "chunk_ids": 500,
        "shards": 3,
    }
    write_token_shards(
        corpus(rows), folder, get_tokenizer_path(name), 70_000, **options
    )
    actual = sorted(read_token_shards(spark, folder).collect())
    assert actual == list(compute_reference_encoding(rows, name, 70_000))


def test_word_cache_resets_when_full(monkeypatch, prose):
    monkeypatch.setattr(token_shards, "MAX_REMEMBERED_WORDS", 1_500)
    encoder = token_shards.Encoder(
        Path(get_tokenizer_path()).read_text(encoding="utf-8")
    )
    for _ in range(6):
        texts = pa.array([prose(500), "", prose(500)])
        assert all(map(np.array_equal, encoder.by_word(texts), encoder.whole(texts)))


def test_empty_table_produces_no_shards(spark, corpus, folder):
    write_token_shards(corpus([]), folder, get_tokenizer_path(), 1)
    assert read_token_shards(spark, folder).collect() == []
