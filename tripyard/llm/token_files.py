"""Token ids in compact binary files.

The ids of all documents, in ascending order of doc_id, are written with one canonical
Huffman code.  Its code lengths come from the counts of the whole corpus and are limited, so
that one table lookup decodes an id.

A token file set is a folder with two Parquet data sets, so that any storage which Spark
reaches will do and a lost task leaves no half-written file:

* ``code``: id and length of its code in bits.  Codes are canonical: ascending by length,
  then by id.
* ``blocks``: runs of whole documents, each decodable by itself.  ``start`` is the number of
  ids in all blocks before it; ``doc_ids`` and ``n_tokens`` list its documents; ``bits`` holds
  the codes, most significant bit first; ``offsets`` has the bit at which every 256th id
  starts (little-endian unsigned 64-bit integers), so that all those stretches are decoded
  side by side.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tripyard.llm.tables import read_table, stored
from tripyard.llm.token_ids import read_tokenizer, worker_encoder
from tripyard.session import fresh_dir

END_ID = 2
MAX_BITS = 20
STRETCH = 256
BLOCK_IDS = 1 << 18


def code_lengths(counts: dict[int, int], max_bits: int = MAX_BITS) -> dict[int, int]:
    """Bits of each id's code in the best prefix code without codes over ``max_bits``.

    Package-merge: of all ids and pairs made so far, the cheapest pairs go up a level;
    every time an id is part of what the last level picks, its code gets a bit.
    """
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    if len(counts) > 1 << max_bits:
        raise ValueError(f"{len(counts)} ids need codes of more than {max_bits} bits")
    single = sorted((n, i, None) for i, n in counts.items())
    level = single
    for _ in range(max_bits - 1):
        pairs = [(a[0] + b[0], -1, (a, b)) for a, b in zip(level[::2], level[1::2])]
        level = list(heapq.merge(single, pairs, key=lambda x: x[0]))
    lengths = dict.fromkeys(counts, 0)
    # A package is shared by at most one parent, so each is opened once.
    opened = level[:2 * len(counts) - 2]
    while opened:
        _, i, parts = opened.pop()
        if parts:
            opened.extend(parts)
        else:
            lengths[i] += 1
    return lengths


class HuffmanCode:
    """Canonical code with the given lengths in bits."""

    def __init__(self, lengths: dict[int, int]):
        order = sorted(lengths, key=lambda i: (lengths[i], i))
        self.ids = np.array(order, np.uint32)
        self.bits = np.array([lengths[i] for i in order], np.uint8)
        self.longest = int(self.bits[-1]) if order else 1
        # In units of the longest code, each code begins where the one before it ends.
        self.spans = 1 << (self.longest - self.bits.astype(np.int64))
        self.codes = (np.cumsum(self.spans) - self.spans) >> (self.longest - self.bits.astype(np.int64))

    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and its length by id."""
        size = int(self.ids.max()) + 1 if len(self.ids) else 0
        codes, bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        codes[self.ids], bits[self.ids] = self.codes, self.bits
        return codes, bits

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length by the next ``longest`` bits."""
        return np.repeat(self.ids, self.spans), np.repeat(self.bits, self.spans)


def encode_ids(ids: np.ndarray, codes: np.ndarray, bits: np.ndarray) -> tuple[bytes, bytes]:
    """The codes of ``ids`` as one bit string, and the offset of every 256th."""
    size = bits[ids]
    ends = np.cumsum(size)
    at = ends - size
    word, inside = at >> 5, (at & 31).astype(np.uint64)
    # Each code lies in one or two 32-bit words; words are sums of their codes' bits.
    placed = codes[ids] << (np.uint64(64) - inside - size.astype(np.uint64))
    out = np.zeros(int(ends[-1] >> 5) + 2 if len(ids) else 0, np.uint64)
    if len(ids):
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
    data = out.astype(">u4").tobytes()[:-(-int(ends[-1]) // 8)] if len(ids) else b""
    return data, at[::STRETCH].astype("<u8").tobytes()


def decode_ids(data: bytes, offsets: bytes, count: int, ids: np.ndarray, bits: np.ndarray,
               longest: int) -> np.ndarray:
    """The ``count`` ids of a bit string.  All stretches advance by one id at a time."""
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    at = np.frombuffer(offsets, "<u8").astype(np.int64)
    found = np.empty((STRETCH, len(at)), np.uint32)
    last = (count - 1) % STRETCH + 1
    for k in range(STRETCH if len(at) > 1 else last if count else 0):
        if k == last:  # the final stretch is shorter
            at = at[:-1]
        code = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - longest)
        found[k, :len(at)] = code
        at = at + bits[code]
    return ids[found.T.reshape(-1)[:count]]


def _blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encoded documents in order, in blocks; ``start`` counts within the task's part.

    The last block of a part also has how often each id occurs in the part.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        start, held, size, total = 0, [], 0, np.zeros(0, np.int64)

        def block(last: bool = False) -> pd.DataFrame:
            nonlocal start, held, total
            ids = b"".join(b for _, b in held)
            here = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            here[:len(total)] += total
            total = here
            found = np.flatnonzero(total) if last else []
            row = (start, [i for i, _ in held], [len(b) // 4 for _, b in held], ids, found, total[found] if last else [])
            start, held = start + len(ids) // 4, []
            return pd.DataFrame([row], columns=["start", "doc_ids", "n_tokens", "ids", "found", "times"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"])):
                held.append((None if pd.isna(doc_id) else doc_id, ids + end))
                size += len(held[-1][1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    size = 0
        if start or held:
            yield block(last=True)

    return docs.mapInPandas(encode, f"start long, doc_ids array<{id_type}>, n_tokens array<long>, ids binary, found array<long>, times array<long>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      max_bits: int = MAX_BITS) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, to the new folder ``path``.

    Null and empty texts have ``end_id`` alone.  Documents without an id come first; those
    with equal ids are ordered by a hash of their texts.  An empty table gives an empty set.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    blocks = stored(
        _blocks(ordered.select("doc_id", "text"), tokenizer, end_id)
        .withColumn("part", F.spark_partition_id()), "token_blocks", compression="zstd")

    # One row per id of the vocabulary.
    counts = blocks.select(F.explode(F.arrays_zip("found", "times"))).groupBy(
        F.col("col.found").alias("id")).agg(F.sum("col.times").alias("n"))
    lengths = code_lengths({r.id: r.n for r in counts.collect()}, max_bits)
    spark.createDataFrame(sorted(lengths.items()), "id long, bits int").coalesce(1).write.parquet(f"{path}/code")
    codes, bits = HuffmanCode(lengths).encoder()

    @F.pandas_udf("bits binary, offsets binary")
    def encoded(ids: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [encode_ids(np.frombuffer(i, "<u4"), codes, bits) for i in ids], columns=["bits", "offsets"])

    sizes = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    # One row per part, of which there are as many as shuffle partitions.
    before = blocks.groupBy("part").agg(F.sum(sizes).alias("_size")).select(
        "part", (F.sum("_size").over(W.orderBy("part")) - F.col("_size")).alias("_before"))
    blocks.where(F.size("doc_ids") > 0).join(F.broadcast(before), "part").withColumn("_code", encoded("ids")).select(
        (F.col("start") + F.col("_before")).alias("start"), "doc_ids", "n_tokens", "_code.bits", "_code.offsets",
    ).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token file set: doc_id, start (ids before it), n_tokens, ids_crc32
    and, unless left out, ids (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    code = HuffmanCode({r.id: r.bits for r in spark.read.parquet(f"{path}/code").collect()})
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:4 + with_ids]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_by_code, bits_by_code = code.decoder()
        for batch in batches:
            for block in batch.itertuples():
                stops = np.cumsum(block.n_tokens)
                ids = decode_ids(block.bits, block.offsets, int(stops[-1]), ids_by_code, bits_by_code,
                                 code.longest).astype("<u4")
                rows = []
                for doc_id, n, stop in zip(block.doc_ids, block.n_tokens, stops):
                    data = ids[stop - n:stop].tobytes()
                    rows.append((doc_id, block.start + stop - n, n, zlib.crc32(data), data)[:4 + with_ids])
                yield pd.DataFrame(rows, columns=names)

    schema = f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    return blocks.mapInPandas(decode, schema + ", ids binary" * with_ids)


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and list what they hold."""
    path = fresh_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), path, read_tokenizer())
    return read_token_files(spark, path, with_ids=False)
