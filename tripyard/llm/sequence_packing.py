"""Packing documents into training sequences of fixed length.

What matters for packing is how many pieces there are of each length, and that table has no
more rows than a sequence has tokens.  The driver plans on it by bin completion: around the
longest piece left it lists the fillings that no other filling dominates, takes them as
often as the counts allow, and gives up a branch whose waste cannot beat the best plan so
far, at first that of best fit.  Spark then numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored
from tripyard.llm.token_ids import read_tokenizer, worker_encoder

CAPACITY = 2048
END_ID = 0
#: Fillings that the search may try before it keeps the best plan found.
SEARCH_STEPS = 20_000
FILLINGS = 3
PIECES_PER_RANGE = 100_000

#: A plan: fillings (lengths of the pieces in one sequence) and how many sequences have them.
Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: Counter[int], capacity: int) -> Plan:
    """Longest pieces first, each into the fullest sequence that has room for it."""
    open_at: dict[int, Counter[tuple[int, ...]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_at if r >= length), default=None)
            if room is None:
                each = capacity // length
                fills = [((length,) * each, left // each), ((length,) * (left % each), 1)]
                for filling, times in fills:
                    if filling and times:
                        open_at.setdefault(capacity - sum(filling), Counter())[filling] += times
                break
            filling, there = open_at[room].popitem()
            times = min(there, left)
            if there > times:
                open_at[room][filling] = there - times
            if not open_at[room]:
                del open_at[room]
            open_at.setdefault(room - length, Counter())[(*filling, length)] += times
            left -= times
    return [(filling, times) for fillings in open_at.values() for filling, times in fillings.items()]


def fullest(counts: Counter[int], fitting: list[int], room: int) -> tuple[int, ...]:
    """The pieces that fill ``room`` best, of any number; long pieces before short ones.

    ``sums`` has a bit for each total that the pieces up to a length can reach.
    """
    inside, sums = (1 << (room + 1)) - 1, [1]
    for x in reversed(fitting):
        reached, left, copies = sums[-1], min(counts[x], room // x), 1
        while left:
            copies = min(copies, left)
            reached |= reached << (copies * x) & inside
            left -= copies
            copies *= 2
        sums.append(reached)
        if reached >> room:
            break
    total, chosen = sums[-1].bit_length() - 1, []
    for x, before in zip(fitting[len(fitting) - len(sums) + 1:], sums[-2::-1]):
        n = next(n for n in range(min(counts[x], total // x), -1, -1) if before >> (total - n * x) & 1)
        chosen += [x] * n
        total -= n * x
    return tuple(chosen)


def every_filling(counts: Counter[int], fitting: list[int], room: int) -> Iterator[tuple[int, ...]]:
    """All ways to fill ``room`` to which no piece left can be added."""
    def fill(at: int, room: int, skipped: int) -> Iterator[tuple[int, ...]]:
        """``skipped`` is the shortest piece left out so far, which must not fit in the end."""
        if at == len(fitting):
            if room < skipped:
                yield ()
            return
        x = fitting[at]
        for n in range(min(counts[x], room // x), -1, -1):
            shortest = min(skipped, x) if n < counts[x] else skipped
            for rest in fill(at + 1, room - n * x, shortest):
                yield (x,) * n + rest

    return fill(0, room, room + 1)


def fillings(counts: Counter[int], lengths: list[int], room: int, most: int | None = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from ``counts``, least waste first.

    One piece that fits exactly dominates everything else.  Then come pairs, for each first
    piece with the longest second one, the fullest filling of any number of pieces unless a pair
    fits exactly, and the greedy one.  Without a limit (``most`` is None) all are listed.
    """
    if counts[room]:
        return [(room,)]
    fitting = [x for x in lengths if x <= room and counts[x]]
    if not fitting:
        return [()]
    if most is None:
        return sorted(every_filling(counts, fitting, room), key=lambda f: (-sum(f), len(f), [-x for x in f]))
    found = {}
    low = len(fitting) - 1
    for i, a in enumerate(fitting):
        # ``fitting`` falls, so the second piece of the best pair only grows.
        while low > i and fitting[low - 1] <= room - a:
            low -= 1
        if low < i:
            break
        b = fitting[low]
        if a + b <= room and (a != b or counts[a] > 1):
            found[a, b] = a + b
            if a + b == room:
                break
    greedy, rest = [], room
    for x in fitting:
        n = min(counts[x], rest // x)
        greedy += [x] * n
        rest -= n * x
    found[tuple(greedy)] = room - rest
    if max(found.values()) < room:
        best = fullest(counts, fitting, room)
        found[best] = sum(best)
    return sorted(found, key=lambda f: (-found[f], len(f), [-x for x in f]))[:most]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS,
                   most: int | None = FILLINGS) -> Plan:
    """Fillings for all pieces in as few sequences as the search finds.

    With ``most`` None every filling is tried around each longest piece; given steps enough, the
    plan is then the best there is, which suits small tables of lengths.
    ``counts`` has the number of pieces by length, from 1 to ``capacity``.
    """
    left = Counter({n: c for n, c in counts.items() if c})
    tokens = sum(n * c for n, c in left.items())
    best = best_fit(left, capacity)
    fewest, least = sum(t for _, t in best), -(-tokens // capacity)
    lengths = sorted(left, reverse=True)
    trail: list[tuple[list[tuple[int, ...]], tuple[int, ...], int, int]] = []
    used = top = 0

    def options() -> list[tuple[int, ...]]:
        longest = lengths[top]
        left[longest] -= 1
        ways = [(longest, *f) for f in fillings(left, lengths[top:], capacity - longest, most)]
        left[longest] += 1
        return ways[::-1]

    while fewest > least and steps:
        while top < len(lengths) and not left[lengths[top]]:
            top += 1
        ways = []
        if top == len(lengths):
            if used < fewest:
                fewest, best = used, [(f, t) for _, f, t, _ in trail]
        elif used - (-tokens // capacity) < fewest:
            ways = options()
        while not ways and trail:
            ways, filling, times, top = trail.pop()
            for n in filling:
                left[n] += times
            tokens += times * sum(filling)
            used -= times
        if not ways:
            break
        filling = ways.pop()
        need = Counter(filling)
        times = min(left[n] // k for n, k in need.items())
        for n, k in need.items():
            left[n] -= k * times
        tokens -= times * sum(filling)
        used += times
        trail.append((ways, filling, times, top))
        steps -= 1
    return best


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """The pieces of every whole text: doc_id, piece, start, length, ids_crc32 and, if asked
    for, ids (little-endian unsigned 32-bit integers).

    Each document ends with ``end_id``, so a null or empty text is one piece of one token.
    Only documents longer than ``capacity`` are cut; the rest of the division comes first.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                ids += end
                size, start = len(ids) // 4, 0
                for piece in range(-(-size // capacity)):
                    stop = start + ((size - start - 1) % capacity + 1)
                    part = ids[4 * start:4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), part)[:5 + with_ids])
                    start = stop
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids])

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInPandas(cut, schema + ", ids binary" * with_ids)


def pack(pieces: DataFrame, capacity: int = CAPACITY, steps: int = SEARCH_STEPS,
         most: int | None = FILLINGS) -> DataFrame:
    """``pieces`` (any rows with a ``length``) with sequence_id and offset.

    Sequences are filled without gaps from offset 0.  Pieces of equal length are
    interchangeable; repeated rows are packed each for itself.  ``steps`` and ``most`` bound the
    search of :func:`plan_sequences`.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.drop("sequence_id", "offset").withColumn(
        "_row", F.monotonically_increasing_id()), "pieces")
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.drop("_row").withColumns(
            {"sequence_id": F.lit(None).cast("long"), "offset": F.lit(None).cast("long")})
    # Places of the pieces of each length: from ``first`` on, ``times`` sequences in a row.
    places, taken, sequence = [], Counter(), 0
    for filling, times in plan_sequences(counts, capacity, steps, most):
        offset = 0
        for length in filling:
            places.append((length, taken[length], times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    plan = spark.createDataFrame(
        places, "_length long, _first long, _times long, _sequence long, offset long")

    ranges = sum(counts.values()) // PIECES_PER_RANGE + 1
    ranged = pieces.withColumn("_range", F.pmod(F.xxhash64("_row"), F.lit(ranges)))
    by_range = W.partitionBy("length").orderBy("_range")
    before = ranged.groupBy("length", "_range").count().select(
        "length", "_range", (F.sum("count").over(by_range) - F.col("count")).alias("_before"))
    rank = F.row_number().over(W.partitionBy("length", "_range").orderBy("_row")) - 1
    ranked = ranged.withColumn("_rank", rank).join(before, ["length", "_range"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))
    # The plan has a few rows per length, whatever the number of pieces.
    placed = ranked.join(
        F.broadcast(plan), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_first"))
        & (F.col("_rank") < F.col("_first") + F.col("_times")))
    return placed.select(
        *[c for c in pieces.columns if c != "_row"],
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"), "offset")


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack(document_pieces(read_table(spark, folder, "documents"), read_tokenizer()))
