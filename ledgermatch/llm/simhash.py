"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Two fingerprints that differ in at most d bits agree on at least one of d + 1
bands of bits, so fingerprints are grouped into cells by each band. A cell that
is too large is split the same way over its other bits. As a cell's bits are
fixed more and more, it cannot stay large: equal fingerprints are one row.

A task searches all its cells of one band in one index. There, fingerprints are
sorted by Gray rank, so that neighbours share many bits. Each upper node holds the
bits that its group shares. Two groups whose shared bits already differ too often
are passed over as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.components import components
from ledgermatch.sources.staging import stage

SEED = 42
FAN = 8
# Most rows of a cell that are searched in one go.
CELL = 16_384
PAIRS = 1 << 15


def fingerprint(text: str, shingle: int) -> int:
    """64-bit SimHash over runs of ``shingle`` words, with A-Z in lower case; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())], "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed number) of every row with a ``doc_id``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.array([fingerprint(t, shingle) for t in rows["text"].fillna("")], np.uint64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "fingerprint": found.view(np.int64)})

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(run, "doc_id long, fingerprint long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the order where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; ``root`` points every row to the first of its group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def group_near(values: np.ndarray, distance: int) -> np.ndarray:
    """For fingerprints sorted by Gray rank, the first row of each one's linked group."""
    # Shared ones and shared zeros of the groups on each level, rows first.
    levels = [(values, ~values)]
    while len(levels[-1][0]) > FAN:
        cuts = np.arange(0, len(levels[-1][0]), FAN)
        levels.append(tuple(np.bitwise_and.reduceat(x, cuts) for x in levels[-1]))
    root = np.arange(len(values))
    top = np.arange(len(levels[-1][0]))
    a, b = (x.ravel() for x in np.meshgrid(top, top, indexing="ij"))
    waiting = [(len(levels) - 1, a, b)]
    steps = np.arange(FAN)
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS:
            waiting += [(level, a[i : i + PAIRS], b[i : i + PAIRS]) for i in range(0, len(a), PAIRS)]
            continue
        ones, zeros = levels[level]
        inside = (a <= b) & (b < len(ones))
        a, b = a[inside], b[inside]
        near = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= distance
        a, b = a[near], b[near]
        if not level:
            _unite(root, a, b)
        elif len(a):
            below = (len(a), FAN, FAN)
            a = np.broadcast_to(a[:, None, None] * FAN + steps[:, None], below).ravel()
            b = np.broadcast_to(b[:, None, None] * FAN + steps, below).ravel()
            waiting.append((level - 1, a, b))
    return root


def _bands(fixed: int, parts: int) -> list[int]:
    """``fixed`` with each one of ``parts`` equal shares of the other bits added."""
    free = [i for i in range(64) if not fixed >> i & 1]
    return [fixed | sum(1 << i for i in share.tolist()) for share in np.array_split(free, parts)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _cells(rows: DataFrame, distance: int, most: int) -> DataFrame:
    """Every row once for each cell it belongs to; ``mask`` and ``bits`` name the cell."""
    done, masks = None, [0]
    rows = rows.withColumn("mask", F.lit(0).cast("long"))
    while True:
        below = {m: _bands(m, distance + 1) for m in masks}
        choices = F.create_map(*(
            x for m, parts in below.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(p)) for p in parts)))
        ))
        split = rows.withColumn("mask", F.explode(choices[F.col("mask")].cast("array<long>")))
        split = split.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        large = stage(split.groupBy("mask", "bits").count().where(F.col("count") > most).drop("count"), "large-cells")
        masks = sorted({m for parts in below.values() for m in parts})
        if large.isEmpty() or all(m.bit_count() > 64 - (distance + 1) for m in masks):
            return split if done is None else done.unionByName(split)
        small = split.join(large, ["mask", "bits"], "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = stage(split.join(large, ["mask", "bits"], "left_semi").drop("bits"), "large-cell-rows")


def _search(distance: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Link the rows of each cell; cells follow each other and may go on in the next batch."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = rows.iloc[-1]
            open_rows = (rows["mask"] == last["mask"]) & (rows["bits"] == last["bits"])
            rest = rows[open_rows]
            yield _link_cells(rows[~open_rows], distance)
        if rest is not None:
            yield _link_cells(rest, distance)

    return run


def _link_cells(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links of near fingerprints, each to the first of its group, by one index per mask over all its cells.

    Rows are sorted by the Gray rank of their masked bits, then of all bits. So a
    cell's rows stand together beside cells that differ in one bit, and upper nodes
    still share most masked bits, by which whole groups are passed over.
    """
    links = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
    for _, own in rows.groupby("mask", sort=False):
        docs, values = own["doc_id"].to_numpy(), own["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(values), gray_rank(own["bits"].to_numpy().view(np.uint64))))
        docs = docs[order]
        links.append(pd.DataFrame({"a": docs, "b": docs[group_near(values[order], distance)]}))
    found = pd.concat(links)
    return found[found["a"] != found["b"]]


def near_duplicates(docs: DataFrame, shingle: int, distance: int, cell: int = CELL) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts
    without words, null ones included, have fingerprint 0 and link like others.
    Rows without a ``doc_id`` are left out; repeated ids give a row each. An
    empty table gives an empty result.
    """
    found = stage(fingerprints(docs, shingle), "fingerprints")
    distinct = stage(found.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    cells = _cells(distinct, distance, cell).repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    reach = components(cells.mapInPandas(_search(distance), "a long, b long"))
    groups = distinct.join(reach, distinct["doc_id"] == reach["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return found.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``docs`` without those that a smaller ``doc_id`` stands for; rows without an id stay."""
    surplus = near_duplicates(docs, shingle, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
