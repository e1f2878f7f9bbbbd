"""Split documents into shards of nearly equal size without separating equal texts.

Leading bits of a hash of the text name the document's atom, so equal texts stand
together. The atoms are put in an order and cut into contiguous shards so that the
largest shard is as small as possible: a binary search over the capacity, where each
candidate is checked greedily by filling one shard after the other.

Atoms with many copies of one text can be large. Each shard's part of the order begins
with its own large atoms, dealt by size, and small ones fill it up. Where a shard still
exceeds the others, it is settled, and what is left is cut anew into the other shards.
"""

from __future__ import annotations

from bisect import bisect_right
from heapq import heappop, heappush
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from razao.llm.places import number_within

#: Leading bits of the text's hash that name its atom; their sizes are at most 65,536 numbers.
ATOM_BITS = 16
#: Atoms above this part of an even share are dealt to the shards first.
LARGE = 0.01


def _ends(before: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where greedily filled shards end, or None if ``shards`` of them can't hold everything.

    ``before[i]`` is the total size of the first i atoms.
    """
    ends = [0]
    while ends[-1] < len(before) - 1 and len(ends) <= shards:
        end = bisect_right(before, before[ends[-1]] + capacity) - 1
        if end == ends[-1]:
            return None  # one atom is larger than the capacity
        ends.append(end)
    return ends[1:] if ends[-1] == len(before) - 1 else None


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """End positions of at most ``shards`` contiguous runs whose largest total is minimal."""
    before = [0, *accumulate(sizes)]
    low, high = 0, before[-1]  # the capacity is above low and at most high
    while high - low > 1:
        middle = (low + high) // 2
        if _ends(before, middle, shards) is None:
            low = middle
        else:
            high = middle
    return _ends(before, high, shards) or []


def _in_order(atoms: list[int], sizes: list[int], shards: int) -> list[int]:
    """Atoms ordered so that even cuts do not meet a large one."""
    share = sum(sizes[a] for a in atoms) / shards
    parts, filled = [[] for _ in range(shards)], [(0, i) for i in range(shards)]
    large = [a for a in atoms if sizes[a] > LARGE * share]
    for atom in sorted(large, key=lambda a: -sizes[a]):
        total, i = heappop(filled)
        parts[i].append(atom)
        heappush(filled, (total + sizes[atom], i))
    room, small = {i: share - total for total, i in filled}, iter(sorted(set(atoms).difference(large)))
    for i, part in enumerate(parts):
        while room[i] > 0 and (atom := next(small, None)) is not None:
            part.append(atom)
            room[i] -= sizes[atom]
    return [*chain(*parts), *small]


def balanced_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each atom: the largest shard is as small as possible, then the next one, and so on."""
    chosen, atoms = [0] * len(sizes), [i for i, size in enumerate(sizes) if size]
    for last in reversed(range(shards)):
        order = _in_order(atoms, sizes, last + 1)
        cuts = minimax_cuts([sizes[a] for a in order], last + 1)
        runs = [order[a:b] for a, b in zip([0, *cuts], cuts)]
        # The last run is the one that the capacity is due to: other runs may be filled up to it.
        runs.sort(key=lambda run: (sum(sizes[a] for a in run), max(sizes[a] for a in run)))
        for shard, run in enumerate(runs, last + 1 - len(runs)):
            for atom in run:
                chosen[atom] = shard
        atoms = [a for run in runs[:-1] for a in run]
        if not atoms:
            break
    return chosen


def _atom(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - ATOM_BITS).cast("int")


def with_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with a column ``_shard``, from 0, which depends on the text alone.

    It also serves to write the documents: ``with_shards(docs).write.partitionBy("_shard")``.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    atoms = docs.select(_atom(text).alias("atom"), (F.octet_length(text) + 1).alias("size"))
    totals = sorted(atoms.groupBy("atom").agg(F.sum("size").alias("size")).collect())
    chosen = zip([r["atom"] for r in totals], balanced_shards([r["size"] for r in totals], shards))
    # A row for each atom, 65,536 at most.
    table = F.broadcast(docs.sparkSession.createDataFrame(list(chosen), "_atom int, _shard int"))
    return docs.join(table, _atom(text) == table["_atom"]).drop("_atom")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The shard of every document and its place there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot``, which counts from 0 without gaps within a shard. A NULL
    text counts as empty. Documents with equal texts share a shard, so a text whose
    copies outweigh an even share makes its shard larger than the others, which stay near equal.
    """
    text = F.coalesce("text", F.lit(""))
    placed = with_shards(docs.select("doc_id", "text"), shards).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.col("_shard").alias("shard"),
    )
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot", cells=4096)
