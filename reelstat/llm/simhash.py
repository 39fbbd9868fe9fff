"""SimHash near-duplicates, found by giving every fingerprint a ball of variants.

Two fingerprints that differ in up to ``2 * half_radius`` bits have a variant in
common that differs from each in at most ``half_radius`` bits. Every distinct
fingerprint is therefore sent to all its variants. A variant receives only
fingerprints of its own ball, 65 at a half radius of one, however many documents
carry them, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.common import materialise
from reelstat.llm.components import connected_components

BLOCK = 1 << 14  # shingles hashed at a time
SEED = 42


def simhash(text: bytes | None, width: int) -> int:
    """Bits that more than half the shingles' hashes have set, as a signed number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        block = words[at : at + BLOCK + width - 1]
        shingles = zip(*(block[i:] for i in range(width)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint of every row: the SimHash of its ``width``-word
    shingles, repeats included, with A-Z lower-cased. Fewer words are one shingle;
    a text without words has fingerprint 0."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = pa.array([simhash(text.as_py(), width) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(sign, f"doc_id {kind}, fingerprint bigint")


def close_fingerprints(prints: DataFrame, half_radius: int = 1) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints of ``prints`` that differ
    in at most ``2 * half_radius`` bits, directly or through others as close."""
    flips = [bits for n in range(half_radius + 1) for bits in combinations(range(64), n)]
    masks = [int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64)) for bits in flips]
    variants = F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(mask)) for mask in masks])
    balls = prints.select("fingerprint", F.explode(variants).alias("variant"))
    met = balls.groupBy("variant").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    # All in one ball are close to each other, so links to the least of them connect them.
    pairs = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * half_radius)


def link_by_simhash(docs: DataFrame, width: int = 3, half_radius: int = 1) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row.

    Rows are linked when their fingerprints differ in at most ``2 * half_radius``
    bits; component_id is the smallest doc_id reachable. NULL and empty texts have
    fingerprint 0 and are linked like any other. A NULL id counts only where a
    component has no other; rows that repeat an id or text each give a row.
    """
    signed = materialise(fingerprints(docs, width), "fingerprints")
    prints = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    prints = materialise(prints, "distinct-fingerprints")
    groups = connected_components(close_fingerprints(prints, half_radius))
    placed = prints.join(groups, F.col("fingerprint") == F.col("node"), "left")
    placed = placed.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    answer = materialise(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return signed.join(answer, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
