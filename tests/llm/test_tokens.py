"""Both encoders against the libraries they have to agree with, and exact round trips."""

import os
import random

import numpy as np
import pytest

from personlink.llm.merge_replay import MergeEncoder, decode_ids, encode_texts, read_ranks
from personlink.llm.shared import new_folder
from personlink.llm.token_records import PieceEncoder, frame, read_records, unframe, write_records

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Deliberately awkward strings.
PARTS = [" ", "  ", "\n", "\x1c", "\x85", "\xa0", "​", "　", "a", "the", "'s", "9", "é", "漢字", "😀", "\x00", "aaaa", "!!", "<|endoftext|>", "́", "\r\n"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    return ["", "aaaaaaaaaaaaa " * 50, *("".join(draw.choices(PARTS, k=draw.randrange(30))) for _ in range(3000))]


def test_merge_replay_equals_library(texts):
    tiktoken = pytest.importorskip("tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    assert [ids.tolist() for ids in MergeEncoder(RANKS).encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_decoding_restores_every_text(documents, odd_rows):
    encoded = encode_texts(documents(odd_rows), RANKS)
    found = sorted(bytes(r.decoded).decode() for r in decode_ids(encoded, RANKS).collect())
    assert found == sorted(text or "" for _, text, _ in odd_rows)
    assert encode_texts(documents(odd_rows).limit(0), RANKS).collect() == []


def test_pieces_equal_whole_texts(texts):
    encoder = PieceEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    whole = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == whole


def test_records_read_back_in_order(spark, documents, odd_rows):
    folder = new_folder(spark, "records")
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    shards = write_records(documents(odd_rows), path, folder)
    read = sorted(read_records(shards, folder, lambda ids: (ids.tolist(),), "ids array<long>").collect(), key=lambda r: r.start)
    encoder, start = PieceEncoder(path), 0
    rows = sorted(odd_rows, key=lambda r: -1 if r[0] is None else r[0])
    assert [r.doc_id for r in read] == [i for i, _, _ in rows]
    for record, (_, text, _) in zip(read, rows, strict=True):
        assert record.start == start
        assert record.ids == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start += len(record.ids)


def test_damaged_record_is_noticed():
    record = bytearray(frame(b"some payload"))
    assert bytes(unframe(memoryview(record), 0)[0]) == b"some payload"
    record[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        unframe(memoryview(record), 0)
