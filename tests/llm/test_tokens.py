"""Tests for token counts, BPE and the token store against the tokenizers library, on synthetic text."""

from __future__ import annotations

import io
import random
import struct
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from pyspark import cloudpickle
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from quitanda.llm import bpe
from quitanda.llm.byte_bpe import ByteBpe
from quitanda.llm.queries import BYTE_BPE_FILE, SENTENCEPIECE_FILE
from quitanda.llm.tasks import SharedVocabulary, tokenizer_file
from quitanda.llm.token_counts import UnigramCounter, count_tokens
from quitanda.llm.token_shards import CorruptShardError, ShardReader, ShardWriter
from quitanda.llm.token_store import TokenStore
from quitanda.llm.words import WordCache
from quitanda.session import settings
from tests.llm.support import (
    make_edge_case_texts,
    make_edge_case_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows

BPE_PATH = tokenizer_file(BYTE_BPE_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(BPE_PATH)
LONG_TEXT = generate_prose(random.Random(0), 30_000) + "".join(make_edge_case_texts(40))
# Splitting any of these texts changes tokens far from the split point.
UNSPLITTABLE_TEXTS = [
    "a" * 3001,
    "=" * 2999,
    " " * 999 + "x",
    "ab" * 900 + "a",
    "7" * 2000,
    "日本😡" * 300,
]


def library_ids(
    text: str | None, tokenizer: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def own() -> ByteBpe:
    return ByteBpe(Path(BPE_PATH).read_bytes())


def test_tasks_on_same_worker_share_loaded_vocabulary(spark):
    pickled_loader = cloudpickle.dumps(UnigramCounter.from_sentencepiece)
    loaders = cloudpickle.loads(pickled_loader), cloudpickle.loads(pickled_loader)
    first, second = (
        SharedVocabulary(spark, tokenizer_file(SENTENCEPIECE_FILE), loader)
        for loader in loaders
    )
    assert first.get() is second.get()


def test_word_cache_handles_slot_collisions():
    cache = WordCache(
        lambda words: [word.encode() for word in words], b" \n", b".,", slot_bits=6
    )
    for text in make_edge_case_texts(300) + [
        f"{'x' * 24}{suffix} " * 2 for suffix in ("", "a", "b", "\0")
    ]:
        values, offsets = cache.apply(pa.array([text, "", text]))
        size = len(text.encode())
        assert bytes(values.tolist()) == text.encode() * 2
        assert list(offsets) == [0, size, size, 2 * size]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_token_counts_match_reference_tie_breaking(byte_fallback):
    rng = random.Random(0)
    texts = make_edge_case_texts(60, "aaabbbc  é😡")
    for trial in range(40):
        alphabet = "abc" if trial % 2 else "abc▁"
        stems = ("".join(rng.choices(alphabet, k=n % 4 + 1)) for n in range(30))
        pieces = {"▁" * rng.randrange(2) + stem for stem in stems}
        # Scores roughly proportional to length produce many tied paths with different token counts.
        scores = {
            piece: -len(piece) - rng.choice((0, 0, 0.5))
            for piece in sorted({*pieces, "▁"})
        }
        reserved_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
        model = Unigram(
            [(token, 0.0) for token in reserved_tokens] + list(scores.items()),
            0,
            byte_fallback,
        )
        expected = [len(model.tokenize(text.replace(" ", "▁"))) for text in texts]
        assert (
            UnigramCounter(scores, byte_fallback).count(pa.array(texts)).to_pylist()
            == expected
        )


def test_token_counts_match_unigram_tokenizer_on_edge_cases(spark):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_FILE)
    )
    non_control_ids = [n for n in range(len(processor)) if not processor.is_control(n)]
    model = Unigram(
        [(processor.id_to_piece(n), processor.get_score(n)) for n in non_control_ids],
        0,
        True,
    )
    rows = make_edge_case_documents(LONG_TEXT) + list(
        enumerate(make_edge_case_texts(200) + UNSPLITTABLE_TEXTS)
    )
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows)), tokenizer_file(SENTENCEPIECE_FILE)
    )
    expected = [
        (doc_id, len(model.tokenize(processor.normalize(text or ""))))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_rows(counts_df.select("doc_id", "n_tokens")), expected)
    assert (
        collect_rows(count_tokens(table(spark, []), tokenizer_file(SENTENCEPIECE_FILE)))
        == []
    )


def test_encode_and_decode_match_reference_tokenizer(own):
    texts = make_edge_case_texts(1500) + UNSPLITTABLE_TEXTS
    encoded = own.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert own.decode(encoded).to_pylist() == texts

    rng = random.Random(0)
    malformed_sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=6) for _ in range(500)
    ]
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        for ids in malformed_sequences
    ]
    assert own.decode(pa.array(malformed_sequences)).to_pylist() == expected


@pytest.mark.parametrize("first_window", [1, 64])
def test_concatenate_matches_full_encoding_for_arbitrary_splits(
    own, monkeypatch, first_window
):
    monkeypatch.setattr("quitanda.llm.byte_bpe._FIRST_WINDOW_TOKENS", first_window)
    rng = random.Random(first_window)
    for text in [
        text for text in make_edge_case_texts(400) if len(text) > 9
    ] + UNSPLITTABLE_TEXTS:
        split_points = sorted(
            {0, len(text), *rng.sample(range(len(text)), rng.randrange(1, 8))}
        )
        chunks = [
            np.array(library_ids(text[start:end]))
            for start, end in pairwise(split_points)
        ]
        assert own.concatenate(chunks).tolist() == library_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(tokenizer_file("word_bpe_49k.json")).read_bytes())


@pytest.mark.parametrize(
    "leaf_bytes, long",
    [(16, LONG_TEXT[-3000:]), (2**15, LONG_TEXT)],
    ids=["tiny", "usual"],
)
def test_edge_case_rows_round_trip_for_any_leaf_size(spark, leaf_bytes, long):
    rows = make_edge_case_documents(long) + list(
        enumerate(make_edge_case_texts(40) + UNSPLITTABLE_TEXTS)
    )
    encoded_df = bpe.encode(
        with_conflicting_columns(table(spark, rows)), BPE_PATH, leaf_bytes=leaf_bytes
    )
    expected = [(doc_id, library_ids(text), text or "") for doc_id, text in rows]
    assert_same_rows(collect_rows(bpe.decode(encoded_df, BPE_PATH)), expected)


def test_empty_or_invalid_input_produces_empty_output(spark):
    assert collect_rows(bpe.encode(table(spark, []), BPE_PATH)) == []
    ids_df = table(spark, [(None,), ([],), ([None, -1, 99_999],)], "ids array<int>")
    assert collect_rows(bpe.decode(ids_df, BPE_PATH).select("text")) == [("",)] * 3


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    "name, end_id, id_type",
    [(BYTE_BPE_FILE, 2, "<u2"), ("word_bpe_49k.json", 70_000, "<u4")],
)
def test_store_writes_edge_case_rows_in_order_as_standard_zstd(
    spark, tmp_path, name, end_id, id_type
):
    tokenizer_path = tokenizer_file(name)
    store_dir = tmp_path / "a store"
    rows = make_edge_case_documents(LONG_TEXT) + [
        (50 - n, text) for n, text in enumerate(make_edge_case_texts(100))
    ]
    with settings(spark, LARGE_DATA_CONF):
        docs_df = with_conflicting_columns(table(spark, rows))
        store = TokenStore.write(
            docs_df, str(store_dir), tokenizer_path, end_id, shard_tokens=2000
        )
    shards = sorted(store_dir.glob("shards/*"))
    # Simulate a partial shard left by a failed task attempt.
    (store_dir / "shards" / "00000000-000000-lost.zst").write_bytes(
        shards[0].read_bytes()[:9]
    )

    actual = sorted(store.read().collect(), key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter(
        (doc_id, *library_ids(text, tokenizer), end_id) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, *unpack_token_ids(row.ids)) for row in actual) == expected
    )
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None] * 2
    assert [row.start for row in actual] == list(
        np.cumsum([0, *(r.n_tokens for r in actual[:-1])])
    )

    compressed = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert len(shards) > 4
    assert np.frombuffer(decompressed, id_type).tolist() == unpack_token_ids(
        b"".join(row.ids for row in actual)
    )

    doc_ids_df = table(spark, [(4,), (4,), (-7,), (999,), (None,)], "doc_id long")
    assert_same_rows(
        collect_rows(store.read(doc_ids_df)), [r for r in actual if r.doc_id in (4, -7)]
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(docs_df, str(store_dir), tokenizer_path, end_id)


def test_empty_table_produces_empty_store(spark, tmp_path):
    assert (
        collect_rows(
            TokenStore.write(table(spark, []), str(tmp_path), BPE_PATH, 2).read()
        )
        == []
    )


def test_shard_corruption_is_detected_and_other_documents_remain_readable():
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=2)
    end_offsets = []
    for doc_id in range(3):
        writer.add(doc_id, np.arange(500) * doc_id)
        end_offsets.append(stream.tell())
    writer.finish()
    content = bytearray(stream.getvalue())
    assert content[-9:] == struct.pack("<IBI", 4, 0x80, 0x8F92EAB1)

    # Flip one bit to corrupt the second frame.
    content[end_offsets[1] - 20] ^= 1
    reader = ShardReader(io.BytesIO(content))
    assert [ids[-1] for ids in reader.documents([0, 2])] == [0, 998]
    with pytest.raises(CorruptShardError):
        list(reader.documents([1]))
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptShardError):
            ShardReader(io.BytesIO(truncated))


@pytest.mark.parametrize("leaf_bytes", [16, 17, 100])
def test_bisect_texts_limits_leaf_size_and_preserves_characters(leaf_bytes):
    texts = [
        *make_edge_case_texts(90),
        "😡" * 99,
        "a" * (leaf_bytes + 1),
        "a" * 4 * leaf_bytes,
    ]
    texts = [text for text in texts if len(text.encode()) > leaf_bytes]
    trees = bpe._bisect_texts(pa.array(["skipped", *texts])[1:], leaf_bytes).to_pylist()
    assert ["".join(leaves) for leaves in trees] == texts
    assert all(len(leaves).bit_count() == 1 for leaves in trees)
    assert all(
        0 < len(leaf.encode()) <= leaf_bytes + 3 for leaves in trees for leaf in leaves
    )
    assert list(map(len, trees[-2:])) == [2, 4]
