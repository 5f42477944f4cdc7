"""Packing tokenised documents into sequences of a fixed length.

Documents become runs of token ids, each closed by an end marker.  Only runs
longer than a sequence are cut.  Pieces are packed by best fit, and the
underfull sequences are then improved by a local search that exchanges pieces:
one for one, two for one, or by a plain move, always so that the sum of the
squared fills grows.  Growing squares gather the free room in few sequences
until they are empty and can go.

Pieces are dealt at random into groups that one task packs at a time.  Underfull
sequences of all groups are then packed again together, until one group is left
or more than half of their pieces stay in underfull sequences.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm.tables import Workspace, read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces that one group holds on average.
GROUP_PIECES = 5_000
# Sequences with fewer tokens are underfull.
FULL_FROM = SEQUENCE_TOKENS - 16

# How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer from its rank file; names of special tokens are ordinary text."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


# A longer run of white space overflows the stack of the faster tokenizer.
_LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")


def token_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """Token ids of a text by the tokenizer in ``vocabulary``, a JSON file.

    Its ranks lie beside it, in a file that ends in ``.tiktoken``.  They give the same
    ids several times faster, but for texts with special tokens or very long white space."""
    exact, fast = Tokenizer.from_file(vocabulary), load_tokenizer(os.path.splitext(vocabulary)[0] + ".tiktoken")
    special = [t.content for t in exact.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(s in text for s in special) or len(text) >= 10_000 and _LONG_SPACE.search(text):
            return exact.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def _pieces_of(ids: bytes) -> Iterator[tuple[int, int, int, int]]:
    """``piece, start, length, crc32`` of a run of ids; the first piece takes the remainder."""
    n = len(ids) // 4
    start, end, piece = 0, (n - 1) % SEQUENCE_TOKENS + 1, 0
    while start < n:
        yield piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])
        start, end, piece = end, end + SEQUENCE_TOKENS, piece + 1


class _Sequences:
    """Sequences being filled, found by their free room and by the pieces they hold."""

    def __init__(self, size: list[int], capacity: int):
        self.size = size
        self.items: list[set[int]] = []
        self.free: list[int] = []
        self.by_free: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms: list[int] = []  # sorted values of free room in use
        self.holding: dict[tuple[int, int], set[int]] = {}  # (room, piece length): underfull sequences
        self.indexed = False

    def enter(self, b: int) -> None:
        room = self.free[b]
        if not self.by_free[room]:
            insort(self.rooms, room)
        self.by_free[room].add(b)
        if self.indexed and room:
            for i in self.items[b]:
                self.holding.setdefault((room, self.size[i]), set()).add(b)

    def leave(self, b: int) -> None:
        room = self.free[b]
        self.by_free[room].discard(b)
        if not self.by_free[room]:
            self.rooms.remove(room)
        if self.indexed and room:
            for n in {self.size[i] for i in self.items[b]}:
                self.holding[room, n].discard(b)

    def open(self, capacity: int) -> int:
        self.items.append(set())
        self.free.append(capacity)
        self.enter(len(self.items) - 1)
        return len(self.items) - 1

    def index(self) -> None:
        self.indexed = True
        for room in self.rooms:
            for b in self.by_free[room] if room else ():
                for i in self.items[b]:
                    self.holding.setdefault((room, self.size[i]), set()).add(b)

    def tightest(self, length: int) -> int | None:
        at = bisect_left(self.rooms, length)
        return next(iter(self.by_free[self.rooms[at]])) if at < len(self.rooms) else None

    def change(self, b: int, add: Iterable[int], drop: Iterable[int]) -> None:
        self.leave(b)
        self.items[b] = (self.items[b] - set(drop)) | set(add)
        self.free[b] += sum(self.size[i] for i in drop) - sum(self.size[i] for i in add)
        self.enter(b)


def pack(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Groups of indexes of ``lengths`` (1 to ``capacity``) that fit together."""
    size = lengths.tolist()
    found = _Sequences(size, capacity)
    for i in sorted(range(len(size)), key=lambda i: -size[i]):
        b = found.tightest(size[i])
        found.change(found.open(capacity) if b is None else b, [i], [])
    found.index()
    # Gather the free room in ever fewer sequences, as long as it could empty one.
    room = sum(found.free)
    emptied = True
    while emptied and room >= capacity:
        emptied = False
        for source in sorted((b for b, x in enumerate(found.items) if x and found.free[b]), key=lambda b: -found.free[b]):
            if room < capacity:
                break
            found.leave(source)  # it is no target for its own pieces
            while found.items[source] and _hand_over(found, source, capacity):
                pass
            if found.items[source]:
                found.enter(source)
            else:
                room -= capacity
                emptied = True
    return [sorted(x) for x in found.items if x]


def _hand_over(found: _Sequences, source: int, capacity: int) -> bool:
    """One exchange that takes tokens out of ``source`` and raises the sum of squared fills."""
    size, mine = found.size, sorted(found.items[source], key=lambda i: -found.size[i])
    fill = capacity - found.free[source]
    for i in mine:
        b = found.tightest(size[i])
        if b is not None and capacity - found.free[b] + size[i] > fill:
            return _exchange(found, source, [i], b, [])
    offers = [(i,) for i in mine] + list(combinations(mine[:16], 2))  # one for one, then two for one
    lengths = [sum(size[i] for i in given) for given in offers]
    for rest in (0, 1, 2, 4, 8, 16, 32, 64):  # best: an exchange that fills the other sequence
        for given, n in zip(offers, lengths, strict=True):
            for room in found.rooms[bisect_right(found.rooms, rest):]:
                there = found.holding.get((room, n - room + rest))
                if there:
                    b = next(iter(there))
                    taken = next(i for i in found.items[b] if size[i] == n - room + rest)
                    return _exchange(found, source, given, b, [taken])
    return False


def _exchange(found: _Sequences, source: int, given: Iterable[int], other: int, taken: Iterable[int]) -> bool:
    found.change(other, given, taken)
    found.items[source] = (found.items[source] - set(given)) | set(taken)
    found.free[source] += sum(found.size[i] for i in given) - sum(found.size[i] for i in taken)
    return True


def tokenised_pieces(docs: DataFrame, vocabulary: str, *, id_col: str, text_col: str) -> DataFrame:
    """``id, piece, start, length, ids_crc32`` for every document; NULL texts count as empty."""
    closing = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(vocabulary)
        for batch in batches:
            rows = [(i, *p) for i, t in enumerate(batch.column(1).to_pylist()) for p in _pieces_of(np.array(encode(t or ""), "<u4").tobytes() + closing)]
            where, *columns = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(where, pa.int64())), *[pa.array(c, pa.int64()) for c in columns]],
                names=["id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    return texts.mapInArrow(cut, f"id {dict(texts.dtypes)['id']}, piece long, start long, length long, ids_crc32 long")


def _pack_groups(key: tuple, table: pa.Table) -> pa.Table:
    lengths = table["length"].to_numpy()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    underfull = np.zeros(len(lengths), bool)
    for k, items in enumerate(pack(lengths)):
        sequence[items] = k
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
        underfull[items] = lengths[items].sum() < FULL_FROM
    base = key[0].as_py() << 24
    return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence + base))
            .append_column("offset", pa.array(offset)).append_column("underfull", pa.array(underfull)))


def pack_documents(docs: DataFrame, vocabulary: str | None = None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids_crc32, sequence_id, offset`` for every piece.

    ``vocabulary`` is the file of a byte-level tokenizer (see ``token_encoder``); by
    default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.  A NULL
    or empty text is one piece with the end marker only.  Repeated rows, and
    rows without an id, are packed like all others.  Other columns are not read."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.keep(tokenised_pieces(docs, vocabulary, id_col=id_col, text_col=text_col), "pieces")
    full = pieces.where(F.col("length") == SEQUENCE_TOKENS)
    rest = pieces.where(F.col("length") < SEQUENCE_TOKENS)
    columns = f"id {dict(pieces.dtypes)['id']}, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long"
    packed = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose, level, again = rest.count(), 0, True
    while again:
        groups = max(1, round(loose / GROUP_PIECES))
        # Dealt by place in the written table: the same on a retry, and even for rows without ids.
        group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)) + F.lit(level << 34)
        done = work.keep(rest.withColumn("group", group).groupBy("group").applyInArrow(_pack_groups, columns + ", underfull boolean"), f"packed-{level}")
        still_loose = done.where("underfull").count() if groups > 1 else 0
        again = 0 < still_loose <= loose / 2
        packed = packed.unionByName((done.where("not underfull") if again else done).drop("underfull"))
        rest, loose, level = done.where("underfull").select(pieces.columns), still_loose, level + 1
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of ``SEQUENCE_TOKENS`` tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))
