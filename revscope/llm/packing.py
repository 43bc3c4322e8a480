"""Pack tokenised documents into fixed-length training sequences.

Bounded-space online packing: each task keeps a fixed number of open sequences. A document goes
whole into the open sequence it fits best. When none has room, the fullest one is topped up with
the front of the document and closed, and the rest opens a new one. At the end of a task its open
sequences are merged, which leaves at most one partly filled sequence per task; those few are
merged again across tasks. Padding is therefore one sequence's at most for every
``MERGE_TASKS`` tasks. Token ids leave the task that made them only for that last merge.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.workspace import cut_lineage, table_path

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 64
END_ID = 1
MERGE_TASKS = 2048
RANKS_FILE = "byte_bpe_50k.tiktoken"
CACHED_CHUNKS = 400_000
SPECIAL_TOKEN, SPECIAL_ID = "<|endoftext|>", 50256
#: The vocabulary's published split pattern.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
_COLUMNS = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]
_ARROW = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in _COLUMNS])


class TokenBytes(dict):
    """Token ids of texts as little-endian 32-bit bytes, remembering chunks met before.

    The split pattern always starts a new piece at a space between two other characters, so such
    a text can be encoded space by space; texts with longer runs of white space are encoded whole.
    """

    _space_run = re.compile(r"\s \s")
    _special = SPECIAL_ID.to_bytes(4, "little")

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode(self, text: str) -> bytes:
        ids = self._encoding.encode_ordinary(text)
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = self[chunk] = self._encode(" " + chunk)
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids; the vocabulary's one special token counts as itself wherever it stands."""
        return self._special.join(map(self._encode_plain, text.split(SPECIAL_TOKEN)))

    def _encode_plain(self, text: str) -> bytes:
        if self._space_run.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, rest))


_ENCODERS: dict[str, TokenBytes] = {}


def encoder(folder: str | None = None) -> TokenBytes:
    """The process's tokenizer from ``folder`` (default: the variable ``TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    if path not in _ENCODERS:
        _ENCODERS[path] = TokenBytes(path)
    return _ENCODERS[path]


class OpenSequences:
    """Places pieces into at most ``most`` open sequences of ``size`` tokens; yields closed ones.

    A piece is (doc_id, start, doc_tokens, ids as bytes). A sequence is a list of pieces.
    """

    def __init__(self, size: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES):
        self.size, self.most = size, most
        self._fills: list[tuple[int, int]] = []  # (tokens held, key), rising
        self._held: dict[int, list[tuple]] = {}
        self._next = 0

    def add(self, doc_id, start: int, total: int, ids: bytes) -> Iterator[list[tuple]]:
        size = self.size
        while len(ids) >= 4 * size:
            yield [(doc_id, start, total, ids[: 4 * size])]
            start, ids = start + size, ids[4 * size :]
        length = len(ids) // 4
        if not length:
            return
        best = bisect_right(self._fills, (size - length, self._next)) - 1
        if best >= 0:
            fill, key = self._fills.pop(best)
        elif len(self._fills) < self.most:
            fill, key = 0, self._open()
        else:
            fill, key = self._fills.pop()
            room = size - fill
            yield [*self._held.pop(key), (doc_id, start, total, ids[: 4 * room])]
            start, ids, length = start + room, ids[4 * room :], length - room
            fill, key = 0, self._open()
        self._held[key].append((doc_id, start, total, ids))
        if fill + length == size:
            yield self._held.pop(key)
        else:
            insort(self._fills, (fill + length, key))

    def _open(self) -> int:
        self._next += 1
        self._held[self._next] = []
        return self._next

    def leftovers(self) -> list[tuple]:
        """The pieces of all sequences still open, the fullest sequence first."""
        pieces = [p for _, key in reversed(self._fills) for p in self._held[key]]
        self._fills, self._held = [], {}
        return pieces


def merged(pieces: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Fill sequences with ``pieces`` in order, cutting where one is full; only the last is short."""
    sequence, room = [], size
    for doc_id, start, total, ids in pieces:
        while ids:
            part, ids = ids[: 4 * room], ids[4 * room :]
            sequence.append((doc_id, start, total, part))
            start, room = start + len(part) // 4, room - len(part) // 4
            if not room:
                yield sequence
                sequence, room = [], size
    if sequence:
        yield sequence


class _Rows:
    """Collects the pieces of finished sequences as Arrow record batches."""

    def __init__(self, first_id: int):
        self.sequence_id, self.rows = first_id, []

    def add(self, sequence: list[tuple], keep_ids: bool = False) -> None:
        offset = 0
        for doc_id, start, total, ids in sequence:
            length = len(ids) // 4
            kept = ids if keep_ids else None
            self.rows.append(
                (doc_id, start, length, zlib.crc32(ids), total, self.sequence_id, offset, kept)
            )
            offset += length
        self.sequence_id += 1

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[] for _ in _COLUMNS]
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t.type) for c, t in zip(columns, _ARROW)], schema=_ARROW
        )


def pack(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack every document, followed by an end token, into sequences of ``size`` tokens.

    One row per piece: its document, the token of the document where it starts, its length, the
    CRC-32 of its ids (little-endian unsigned 32-bit), the document's token count, its sequence
    and its place there. An empty or NULL text is packed as its end token alone; repeated rows
    are packed as often as they occur; a NULL id is kept.
    """
    end = END_ID.to_bytes(4, "little")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, opened = encoder(tokenizer_dir), OpenSequences(size, open_sequences)
        out = _Rows(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = tokens.encode(text) + end
                    for sequence in opened.add(doc_id, 0, len(ids) // 4, ids):
                        out.add(sequence)
                yield out.batch()
        for sequence in merged(opened.leftovers(), size):
            out.add(sequence, keep_ids=sum(len(p[3]) for p in sequence) < 4 * size)
        yield out.batch()

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids")))
        group = table.column("sequence_id")[0].as_py() // (MERGE_TASKS << 32)
        out = _Rows((1 << 62) + (group << 32))
        for sequence in merged(pieces, size):
            out.add(sequence)
        return pa.Table.from_batches([out.batch()])

    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    pieces = cut_lineage(texts.mapInArrow(fill, PIECE_SCHEMA))
    rest = (
        pieces.where(F.col("ids").isNotNull())
        .groupBy(F.shiftright("sequence_id", 32 + MERGE_TASKS.bit_length() - 1))
        .applyInArrow(merge, PIECE_SCHEMA)
    )
    return pieces.where(F.col("ids").isNull()).unionByName(rest).drop("ids")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    return pack(spark.read.parquet(table_path(source_dir, "documents")))
