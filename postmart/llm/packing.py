"""Pack documents into training sequences of several context sizes.

A document belongs to the tier of the largest context size it fills.  It goes whole into
the gap of a longer tier's open window if one is large enough, else into windows of its
own tier.  Documents may be cut at any token, so no window is padded while documents
arrive.  At the end of a task, what the shorter tiers hold fills the longest window, and
the remainder is cut into ever shorter windows, each a power of two that it fills exactly.
So nothing is padded at all.

Each task packs the documents it reads, so nothing is shuffled.  Windows are numbered
by task, and grouped into steps of equal token count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from postmart.llm.tables import read_documents, with_python
from postmart.llm.tokens import encoder, ids_crc32, tokenizer_path
from postmart.llm.word_hashes import slices

#: Context sizes, longest first.  All are powers of two.
TIERS = (4096, 2048, 1024, 512)
#: Tokens in one training step's group of sequences.
STEP_TOKENS = 16 * TIERS[0]
#: Sequence ids of a task start at its number shifted by this many bits.
TASK_BITS = 33

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context_size int, step_group long"
)


class Packer:
    """Places documents of one task into windows, in the order they arrive.

    Every tier keeps one open window, so memory holds at most one window of each size.
    """

    def __init__(self, first_sequence: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        self.tiers = tiers
        self.step_tokens = step_tokens
        self.next_sequence = first_sequence
        self.first_sequence = first_sequence
        self.step_fill = [0] * len(tiers)
        self.open: dict[int, list] = {size: [] for size in tiers}
        self.filled = dict.fromkeys(tiers, 0)

    def _tier(self, length: int) -> int:
        """The longer tier whose open window has the smallest sufficient gap, else the own tier."""
        own = next((size for size in self.tiers if length >= size), self.tiers[-1])
        gaps = [(size - self.filled[size], size) for size in self.tiers if size > own and self.filled[size]]
        return min((gap for gap in gaps if gap[0] >= length), default=(0, own))[1]

    def _close(self, size: int) -> Iterator[tuple]:
        """Give the open window of a tier its number and step."""
        sequence, self.next_sequence = self.next_sequence, self.next_sequence + 1
        # A step holds windows of one tier, and as many tokens as any other step.  Cut
        # remainders shorter than every tier share the last tier's steps.
        tier = min(sum(size < other for other in self.tiers), len(self.tiers) - 1)
        step = self.first_sequence + self.step_fill[tier] // self.step_tokens * len(self.tiers) + tier
        self.step_fill[tier] += size
        offset = 0
        for doc_id, start, ids, doc_tokens in self.open[size]:
            length = len(ids) // 4
            yield doc_id, start, length, ids_crc32(ids), doc_tokens, sequence, offset, size, step
            offset += length
        self.open[size], self.filled[size] = [], 0

    def _put(self, size: int, doc_id: int | None, start: int, ids: bytes, doc_tokens: int) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            take = min(size - self.filled[size], (len(ids) - at) // 4)
            self.open[size].append((doc_id, start + at // 4, ids[at : at + 4 * take], doc_tokens))
            self.filled[size] += take
            at += 4 * take
            if self.filled[size] == size:
                yield from self._close(size)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Place one document's ids; yields the pieces of every window this fills."""
        total = len(ids) // 4
        yield from self._put(self._tier(total), doc_id, 0, ids, total)

    def finish(self) -> Iterator[tuple]:
        """Fill the longest window from the shorter tiers, then cut the remainder exactly."""
        longest = self.tiers[0]
        for size in self.tiers[1:]:
            rest, self.open[size], self.filled[size] = self.open[size], [], 0
            for doc_id, start, ids, doc_tokens in rest:
                yield from self._put(longest, doc_id, start, ids, doc_tokens)
        rest, left = self.open.pop(longest), self.filled[longest]
        for size in (1 << bit for bit in reversed(range(left.bit_length()))):
            if left & size:
                self.open[size], rest = _cut(rest, size)
                yield from self._close(size)


def _cut(pieces: list[tuple], tokens: int) -> tuple[list[tuple], list[tuple]]:
    """Split open pieces after a number of tokens."""
    taken, rest = [], []
    for doc_id, start, ids, doc_tokens in pieces:
        here = min(tokens, len(ids) // 4)
        tokens -= here
        if here:
            taken.append((doc_id, start, ids[: 4 * here], doc_tokens))
        if 4 * here < len(ids):
            rest.append((doc_id, start + here, ids[4 * here :], doc_tokens))
    return taken, rest


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Pack every document, one row per piece (see ``PIECES``).

    ``ids_crc32`` covers the piece's ids, ``offset`` is its place in the sequence.  A null
    text is an empty document, which is its end id alone.  A null ``doc_id`` stays null,
    repeated rows are packed as often as they occur, and an empty table gives no rows.
    Only ``doc_id`` and ``text`` are read; other columns don't matter.
    """
    end = end_id.to_bytes(4, "little")
    schema = pa.schema([
        (name, pa.int32() if kind == "int" else pa.int64())
        for name, kind in (field.split() for field in PIECES.split(", "))
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        packer = Packer(TaskContext.get().partitionId() << TASK_BITS)

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), schema.types, strict=True)],
                schema=schema,
            )

        for batch in batches:
            for part in slices(batch):
                found = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text")), strict=True):
                    found.extend(packer.add(doc_id, ids + end))
                if found:
                    yield rows(found)
        if found := list(packer.finish()):
            yield rows(found)

    narrow = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return with_python(narrow).mapInArrow(pack, PIECES)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))
