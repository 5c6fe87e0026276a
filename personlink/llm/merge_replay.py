"""Byte-level BPE by replaying merges over a corpus of distinct pieces.

The pieces of many texts are encoded together: an inverted index leads from each
mergeable token pair to the positions where it stands, merges are applied in rank
order wherever they occur, and only the neighbours of a merged pair are looked up again.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import operator
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from personlink.llm.shared import read_table, ship_package, written

#: White space as Unicode defines it; the pattern splits a text into pieces that are merged separately.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
CACHED_PIECES = 250_000
BATCH_ROWS = 2000
#: Bytes of distinct pieces merged together, and characters of text encoded together. Neither cuts a piece or text.
PIECE_PORTION, TEXT_PORTION = 1 << 20, 1 << 23


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """One piece merged by itself, the lowest and leftmost pair first."""
    tokens = [piece[i : i + 1] for i in range(len(piece))]
    while len(tokens) > 1:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])))
        if rank == len(ranks):
            break
        tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
    return [ranks[t] for t in tokens]


class MergeTable:
    """Which token each pair of adjacent tokens merges into."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], "int64")
        pairs = {
            ranks[token[:i]] * self.none + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), "int64")
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], "int64")

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype("int64") * self.none + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], self.none)


def apart(found: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs in a row, the first, third, fifth and so on."""
    chained = np.append(False, after[found[:-1]] == found[1:])
    if not chained.any():
        return found
    place = np.arange(len(found))
    return found[(place - np.maximum.accumulate(np.where(chained, 0, place))) % 2 == 0]


def replay_merges(pieces: list[bytes], table: MergeTable) -> list[np.ndarray]:
    """Token ids of each piece: all merges in rank order, each wherever it applies."""
    text = np.frombuffer(b"".join(pieces), "uint8")
    ends = np.cumsum([len(p) for p in pieces], dtype="int64")
    starts = np.append(0, ends)[:-1]
    token = np.append(table.bytes[text], -1).astype("int32")  # the last place stands for "no neighbour"
    nothing = len(text)
    after, before = np.arange(1, nothing + 2, dtype="int32"), np.arange(-1, nothing, dtype="int32")
    filled = ends > starts
    after[ends[filled] - 1], before[starts[filled]] = nothing, nothing
    places: dict[int, list[np.ndarray]] = {}  # the inverted index: positions of the pairs behind each merge
    waiting: list[int] = []

    def enter(at: np.ndarray) -> int:
        """Index the pairs that start at these positions; the lowest merge among them."""
        at = at[(at != nothing) & (after[at] != nothing)]
        merge = table.lookup(token[at], token[after[at]])
        order = np.argsort(merge, kind="stable")
        at, merge = at[order], merge[order]
        cuts = np.flatnonzero(np.append(True, merge[1:] != merge[:-1])) if len(at) else []
        for cut, end in zip(cuts, [*cuts[1:], len(at)]):
            if (rank := int(merge[cut])) < table.none:
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(at[cut:end])
        return int(merge[0]) if len(at) else table.none

    enter(np.arange(nothing))
    unordered: list[np.ndarray] = []
    while waiting:
        rank = heapq.heappop(waiting)
        found = places.pop(rank)
        at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        right = after[at]
        alive = (token[at] >= 0) & (right != nothing)
        at = at[alive]
        at = at[table.lookup(token[at], token[after[at]]) == rank]  # others lost a part to an earlier merge
        if not len(at):
            continue
        at = apart(at, after)
        right = after[at]
        token[at], token[right] = rank, -1
        after[at] = after[right]
        before[after[at]] = at
        if enter(np.append(before[at], at)) <= rank:
            unordered.append(at)
    made = [token[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    ids = [part[part >= 0] for part in made]
    if unordered:  # a merge made an earlier one possible: those pieces are merged singly
        for i in np.unique(np.searchsorted(ends, np.concatenate(unordered), "right")).tolist():
            ids[i] = np.array(merge_piece(pieces[i], table.ranks))
    return [np.array([table.ranks[piece]]) if piece in table.ranks else found for piece, found in zip(pieces, ids)]


def portions(items: list, size: int) -> Iterator[list]:
    """Consecutive items of about ``size`` bytes or characters in all."""
    ends = np.cumsum([len(item) for item in items], dtype="int64") // size
    for _, part in itertools.groupby(zip(ends.tolist(), items), key=operator.itemgetter(0)):
        yield [item for _, item in part]


class MergeEncoder:
    """Encodes batches of texts; pieces seen before are not merged again."""

    def __init__(self, ranks_path: str):
        import regex

        self.table, self.split = MergeTable(read_ranks(ranks_path)), regex.compile(PATTERN).findall
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = defaultdict(itertools.count().__next__)  # pieces in the order they came
        self.ids, self.sizes, self.ends = (np.zeros(0, kind) for kind in ("int32", "int64", "int64"))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [ids for part in portions(texts, TEXT_PORTION) for ids in self.encode_together(part)]

    def encode_together(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.number) > CACHED_PIECES:
            self.forget()
        known = len(self.number)
        coded = [np.fromiter(map(self.number.__getitem__, self.split(text)), "int32") for text in texts]
        ids, sizes = [self.ids], [self.sizes]
        for part in portions([piece.encode() for piece in itertools.islice(self.number, known, None)], PIECE_PORTION):
            merged = replay_merges(part, self.table)
            ids.append(np.concatenate(merged).astype("int32"))
            sizes.append(np.array([len(found) for found in merged], "int64"))
        self.ids, self.sizes = np.concatenate(ids), np.concatenate(sizes)
        self.ends = np.cumsum(self.sizes)
        return [self.ids_of(pieces) for pieces in coded]

    def ids_of(self, pieces: np.ndarray) -> np.ndarray:
        sizes = self.sizes[pieces]
        ends = np.cumsum(sizes)
        return self.ids[np.arange(sizes.sum()) + np.repeat(self.ends[pieces] - ends, sizes)]


@functools.cache
def encoder_of(ranks_path: str) -> MergeEncoder:
    """One encoder for all tasks of a Python worker."""
    return MergeEncoder(ranks_path)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``text`` replaced by its ``token_ids``; null and empty texts have none.

    Every row is encoded by itself, so repeated rows, null ids and further columns
    pass through unchanged. A column named ``token_ids`` is replaced.
    """
    ship_package(docs.sparkSession)
    rows = docs.drop("token_ids").withColumn("text", F.coalesce("text", F.lit("")))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(encoder_of(ranks_path).encode(batch.tolist()), dtype=object)

    return rows.withColumn("token_ids", encode("text")).drop("text")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for."""

    ship_package(encoded.sparkSession)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, ids.tolist())) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, the number of tokens, and digests of the ids and of the text decoded from them.

    The ids are written first, so that encoding and decoding do not hold Python workers at the same time,
    and texts go to Python in smaller batches than Spark's usual 10,000 rows.
    """
    conf, rows = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = conf.get(rows)
    conf.set(rows, BATCH_ROWS)
    try:
        encoded = written(encode_texts(docs.select("doc_id", "text"), ranks_path), "token-ids")
    finally:
        conf.set(rows, usual)
    decoded = decode_ids(encoded, ranks_path)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual ranks and decoded again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoding_digests(read_table(spark, data_dir, "documents"), ranks)
