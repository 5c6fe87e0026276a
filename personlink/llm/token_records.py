"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A shard holds one record per document: the payload's length (uint64), a masked
checksum of those eight bytes (uint32), the payload, and a masked checksum of the
payload. A payload is the document id (int64) and its token ids in the shard's
integer type. The shard's ``.index`` file holds the offset of every record (uint64),
so a loader can read records in any order. All numbers are little-endian.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from personlink.llm.shared import new_folder, read_table, ship_package, written

SHARDS = "shard long, path string, width int, n_records long, n_tokens long"
READ_BYTES = 1 << 24
#: Token boundaries of byte-level tokenizers include every space before visible text.
CUT = re.compile(r"(?= \S)")
CACHED_PIECES = 1_000_000


def masked(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum of checksums stays meaningful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    head = struct.pack("<Q", len(payload))
    return b"".join((head, struct.pack("<I", masked(head)), payload, struct.pack("<I", masked(payload))))


def unframe(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the record at ``at`` and the position after it; raises if it is damaged."""
    (size,) = struct.unpack_from("<Q", data, at)
    start = at + 12
    payload = data[start : start + size]
    sums = struct.unpack_from("<I", data, at + 8)[0], struct.unpack_from("<I", data, start + size)[0]
    if sums != (masked(data[at : at + 8]), masked(payload)):
        raise ValueError(f"damaged record at byte {at}")
    return payload, start + size + 4


class PieceEncoder:
    """Encodes texts with the tokenizers library, each distinct piece once.

    Texts are cut before single spaces, where byte-level pre-tokenizers cut too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, "int64")
        for token, i in vocabulary.items():
            self.sizes[i] = len(token)  # a character of a byte-level token is a byte of text
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces end to end, as a text of their own, and tell them apart by their bytes."""
        for start in range(0, len(pieces), 1000):
            some = pieces[start : start + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, "int64")
            ends = np.cumsum([len(piece.encode()) for piece in some])
            cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends, "left") + 1
            data, width = ids.astype(self.dtype).tobytes(), int(self.dtype[-1])
            for piece, first, last in zip(some, [0, *cuts[:-1].tolist()], cuts.tolist()):
                self.known[piece] = data[first * width : last * width]

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [CUT.split(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = {piece for pieces in cut for piece in pieces}.difference(self.known)
        self.learn([piece for piece in new if piece[:1] == " " and piece[1:2].strip()])
        for piece in new.difference(self.known):  # beginnings of texts
            self.known[piece] = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, self.dtype).tobytes()
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


@functools.cache
def encoder_of(path: str) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    return PieceEncoder(path)


def write_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` and write shards to ``folder`` in ascending ``doc_id`` order; one row per shard.

    Every document ends with ``end_id``. A null text is empty, a null ``doc_id``
    comes first and reads back as null; repeated rows are written each. A task
    that runs again replaces its shard as a whole.
    """

    def shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        encoder = encoder_of(tokenizer_path)
        end = np.array([end_id], encoder.dtype).tobytes()
        task = TaskContext.get()
        name, own = f"{base}/part-{task.partitionId():06d}", f".{task.taskAttemptId()}.tmp"
        at = records = size = 0
        with store.open_output_stream(name + own) as data, store.open_output_stream(name + ".index" + own) as index:
            for batch in batches:
                for start in range(0, len(batch), 1024):
                    some = batch.iloc[start : start + 1024]
                    for known, doc_id, ids in zip(some["known"], some["doc_id"], encoder.encode(some["text"].tolist()), strict=True):
                        record = frame(struct.pack("<?q", known, doc_id) + ids + end)
                        index.write(struct.pack("<Q", at))
                        data.write(record)
                        at += len(record)
                        records += 1
                        size += (len(ids) + len(end)) // len(end)
        if not records:
            store.delete_file(name + own)
            store.delete_file(name + ".index" + own)
            return
        store.move(name + ".index" + own, name + ".index")
        store.move(name + own, name + ".records")
        yield pd.DataFrame({"shard": [task.partitionId()], "path": [name + ".records"], "width": [len(end)], "n_records": [records], "n_tokens": [size]})

    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").isNotNull().alias("known"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = rows.repartitionByRange("known", "doc_id").sortWithinPartitions("known", "doc_id", F.xxhash64("text"))
    return written(ordered.mapInPandas(shard, SHARDS), "shards")


def records_of(store, path: str, width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Document ids and token ids of a shard in file order, a bounded stretch at a time."""
    with store.open_input_file(path.removesuffix(".records") + ".index") as file:
        offsets = np.frombuffer(file.read(), "<u8").astype("int64")
    with store.open_input_file(path) as file:
        bounds = np.append(offsets, file.size())
        first = 0
        while first < len(offsets):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + READ_BYTES, "right")) - 1)
            data = memoryview(file.read_at(int(bounds[last] - bounds[first]), int(bounds[first])))
            for at in bounds[first:last] - bounds[first]:
                payload, _ = unframe(data, int(at))
                known, doc_id = struct.unpack_from("<?q", payload)
                yield doc_id if known else None, np.frombuffer(payload[9:], f"<u{width}")
            first = last


def read_records(shards: DataFrame, folder: str, describe: Callable[[np.ndarray], tuple], columns: str) -> DataFrame:
    """Per document ``doc_id``, ``start`` (tokens of all documents before it) and ``describe(ids)``, read from the files."""
    names = [c.split()[0] for c in columns.split(",")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(folder)

        def table(rows: list[tuple]) -> pd.DataFrame:
            made = pd.DataFrame(rows, columns=["doc_id", "start", *names])
            return made.astype({"doc_id": "Int64"})

        for batch in batches:
            for path, width, start in zip(batch["path"], batch["width"], batch["before"], strict=True):
                rows = []
                for doc_id, ids in records_of(store, path, width):
                    rows.append((doc_id, start, *describe(ids)))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield table(rows)
                        rows = []
                yield table(rows)

    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    located = shards.withColumn("before", before)  # one small row per shard
    return located.repartition(max(1, shards.count())).mapInPandas(read, f"doc_id long, start long, {columns}")


def checksum(ids: np.ndarray) -> tuple[int, int]:
    return len(ids), zlib.crc32(ids.astype("<u4").tobytes())


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report each one's place and checksum as read back."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_folder(spark, "token-records")
    shards = write_records(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_records(shards, folder, checksum, "n_tokens long, ids_crc32 long")
