"""Removal of repeated byte strings by common-prefix intervals of suffix arrays.

A byte is removed if a string of ``length`` bytes around it also starts earlier:
in a document with a smaller id, or earlier in the same one. The first
occurrence stays.

No task could sort the suffixes of a whole corpus, so windows are dealt out
first. Each window of ``length`` bytes goes by the smallest hash of the short
strings in it. Equal windows share that key, and so do most neighbours, which
travel together as one run. Runs whose key or content nobody else has are done.
Runs equal as a whole are settled by their hash. What remains is text that
partly agrees: its suffixes are sorted, and a scan over their common prefixes
builds the tree of intervals, each a repeated string with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.sources.staging import stage

SEED_BYTES = 32
# Runs of one key that are sorted together; beyond it each window goes by its own hash.
GROUP = 4096
CHUNK = 1 << 21
BASE = 0x9E3779B97F4A7C15
SPANS = "array<struct<start:long,end:long>>"


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash for each substring of ``size`` bytes, a power of two, by joining ever longer ones."""
    h, base, width = text.astype(np.uint64) + np.uint64(1), BASE, 1
    while width < size:
        h = h[:-width] * np.uint64(base) + h[width:]
        base, width = base * base % (1 << 64), 2 * width
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return np.minimum(values[: len(values) - size + width], values[size - width :]) if width < size else values


def runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, first window and number of windows of each run of a text."""
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none
    hashes = _hashes(np.frombuffer(text, np.uint8), SEED_BYTES)
    keys = _sliding_min(hashes, length - SEED_BYTES + 1)
    # A run also ends where its short string drops out and an equal one takes over.
    # So windows of text that repeats itself never share a run.
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (hashes[: len(keys) - 1] == keys[:-1])])
    return keys[starts], starts, np.diff(np.r_[starts, len(keys)])


def _merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Spans with those of one document that touch joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return pd.DataFrame({"doc_id": doc, "start": start, "end": end})
    number = np.cumsum(np.r_[0, doc[1:] != doc[:-1]])
    wide = np.int64(end.max() + 1)
    reach = np.maximum.accumulate(end + number * wide) - number * wide
    new = np.r_[True, (number[1:] != number[:-1]) | (start[1:] > reach[:-1])]
    first = np.flatnonzero(new)
    return pd.DataFrame({"doc_id": doc[first], "start": start[first], "end": reach[np.r_[first[1:], len(doc)] - 1]})


def _without_copies(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """One row for each content of a batch, the earliest; later ones become removed spans.

    Thus a content that most documents have reaches its group once per batch.
    """
    rows = rows.sort_values(["content", "doc_id", "start"], ignore_index=True)
    again = rows["content"].duplicated().to_numpy()
    gone = rows[again]
    start = gone["start"].to_numpy()
    spans = _merged(gone["doc_id"].to_numpy(), start, start + gone["windows"].to_numpy() + length - 1)
    # Spans only pass through the groups, so they are dealt out by place.
    spans["key"] = spans["doc_id"].to_numpy() * 1_000_003 + spans["start"].to_numpy()
    return pd.concat([rows[~again], spans.assign(content=0, windows=0)], ignore_index=True)


def _document_runs(docs: DataFrame, length: int) -> DataFrame:
    """Rows for runs, and for removed spans: the latter have an ``end``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            keys, starts, sizes, contents, owners = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"].fillna("")):
                text = text.encode()
                key, start, size = runs(text, length)
                keys.append(key)
                starts.append(start)
                sizes.append(size)
                owners.append(np.full(len(key), doc_id, np.int64))
                contents += [digest(text[a:b]) for a, b in zip(start.tolist(), (start + size + length - 1).tolist())]
            rows = pd.DataFrame({
                "key": np.concatenate(keys).view(np.int64), "content": np.array(contents, np.uint64).view(np.int64),
                "doc_id": np.concatenate(owners), "start": np.concatenate(starts), "windows": np.concatenate(sizes),
            })
            yield _without_copies(rows, length).assign(end=lambda x: x["end"].fillna(0) if "end" in x else 0)

    return docs.mapInPandas(run, "key long, content long, doc_id long, start int, windows int, end int")


def _settled(found: DataFrame, length: int) -> DataFrame:
    """Removed spans (``end`` over 0), and the runs that only partly agree with others of their key."""
    group = Window.partitionBy("key")
    order = group.orderBy("content", "doc_id", "start")
    place = F.struct("doc_id", "start")
    # Removed spans of two documents can share a key; they are no copies of each other.
    again = (F.col("end") == 0) & (F.lag("content").over(order) == F.col("content")) & (F.lag(place).over(order) != place)
    return (
        found.withColumn("again", F.coalesce(again, F.lit(False)))
        .withColumn("rows", F.count("*").over(group))
        .withColumn("alike", F.min("content").over(group) == F.max("content").over(group))
        .where("end > 0 or again or not alike")
        .withColumn("end", F.expr(f"if(again, start + windows + {length - 1}, end)"))
        .select("doc_id", "start", "end", "key", "windows", (F.col("rows") > GROUP).alias("common"))
    )


def _open_text(docs: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The text of open runs. Those of a very common key are cut into single windows, each under its own hash."""
    # A document has at most one run for each of its windows.
    by_doc = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "key", "common")).alias("runs"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["runs"]):
                text = text.encode()
                for r in own:
                    start, windows = r["start"], r["windows"]
                    if r["common"]:
                        for at in range(start, start + windows):
                            body = text[at : at + length]
                            content = digest(body) - (1 << 63)
                            rows.append((content, content, doc_id, at, 1, body))
                    else:
                        body = text[start : start + windows + length - 1]
                        rows.append((r["key"], digest(body) - (1 << 63), doc_id, start, windows, body))
            columns = ["key", "content", "doc_id", "start", "windows", "body"]
            out = _without_copies(pd.DataFrame(rows, columns=columns), length)
            yield out.assign(end=out["end"].fillna(0)).drop(columns=["content", "windows"])

    return docs.join(by_doc, "doc_id").select("doc_id", "text", "runs").mapInPandas(
        run, "key long, doc_id long, start int, body binary, end int"
    )


class SuffixArray:
    """Suffixes of several strings, sorted by their first ``DEPTH`` bytes, with common prefixes."""

    DEPTH = 128

    def __init__(self, strings: list[bytes], shortest: int):
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        text = np.frombuffer(b"".join(strings), np.uint8)
        n = len(text)
        self.string = np.repeat(np.arange(len(strings)), sizes)
        # Bytes from each place to the end of its string.
        self.left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)
        # UTF-8 has no byte 255, so 0 can stand for the end.
        padded = np.r_[text + np.uint8(1), np.zeros(8, np.uint8)].astype(np.uint64)
        word = np.zeros(n, np.uint64)
        for i in range(8):
            word = (word << np.uint64(8)) | np.where(self.left > i, padded[i : n + i], np.uint64(0))
        self.ranks, width = {8: self._rank(word)}, 8
        while width < self.DEPTH:
            rank = self.ranks[width]
            after = np.zeros(n, np.int64)
            after[:-width or None][: max(0, n - width)] = rank[width:] + 1
            after[self.left <= width] = 0
            self.ranks[2 * width] = self._rank((rank << 32) | after)
            width *= 2
        starts = np.flatnonzero(self.left >= shortest)
        self.order = starts[np.argsort(self.ranks[self.DEPTH][starts], kind="stable")]
        self.text = text
        self.common = self._common(self.order[:-1], self.order[1:])

    @staticmethod
    def _rank(values: np.ndarray) -> np.ndarray:
        order = np.argsort(values)
        ordered = values[order]
        rank = np.empty(len(values), np.int64)
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        return rank

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair, up to ``DEPTH``."""
        same = np.zeros(len(a), np.int64)
        most = np.minimum(np.minimum(self.left[a], self.left[b]), self.DEPTH)
        for width in sorted(self.ranks, reverse=True):
            fits = np.flatnonzero(same + width <= most)
            x, y = a[fits] + same[fits], b[fits] + same[fits]
            same[fits] += np.where(self.ranks[width][x] == self.ranks[width][y], width, 0)
        for _ in range(7):
            fits = np.flatnonzero(same < most)
            fits = fits[self.text[a[fits] + same[fits]] == self.text[b[fits] + same[fits]]]
            if not len(fits):
                break
            same[fits] += 1
        return same


def repeat_intervals(array: SuffixArray, shortest: int) -> Iterator[tuple[int, list[int]]]:
    """Repeated strings of ``shortest`` bytes or more: their length and later occurrences.

    One scan over the sorted suffixes keeps the open intervals on a stack. An
    interval hands on its first occurrence, so each place is named once, at the
    longest string of which it isn't the first. An interval whose occurrences all
    follow the same byte is passed over, as the string one byte longer to the
    left has them too; not so if its length was cut off at the sorted depth.
    """
    before = np.where(
        (array.order > 0) & (array.string[array.order] == array.string[array.order - 1]),
        array.text[array.order - 1].astype(np.int64), -1,
    ).tolist()
    order, common = array.order.tolist(), array.common.tolist()
    # Each open interval: length, first occurrence, byte before all (-1: they differ), other occurrences.
    stack: list[list] = []

    def close(item: list) -> Iterator[tuple[int, list[int]]]:
        if item[3] and (item[2] < 0 or item[0] >= array.DEPTH):
            yield item[0], item[3]

    def add(item: list, first: int, byte: int) -> None:
        item[3].append(max(item[1], first))
        item[1] = min(item[1], first)
        if item[2] != byte:
            item[2] = -1

    for i, place in enumerate(order):
        length = common[i - 1] if i else 0
        first, byte = None, -1
        while stack and stack[-1][0] > length:
            item = stack.pop()
            if first is not None:
                add(item, first, byte)
            yield from close(item)
            first, byte = item[1], item[2]
        if first is not None and length >= shortest:
            if stack and stack[-1][0] == length:
                add(stack[-1], first, byte)
            else:
                stack.append([length, first, byte, []])
        following = common[i] if i < len(common) else 0
        if following >= shortest and following > (stack[-1][0] if stack else 0):
            stack.append([following, place, before[i], []])
        elif stack:
            add(stack[-1], place, before[i])
    first, byte = None, -1
    while stack:
        item = stack.pop()
        if first is not None:
            add(item, first, byte)
        yield from close(item)
        first, byte = item[1], item[2]


def _repeated(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Removed spans among the strings of some whole groups.

    Later copies of a whole string go at once. Of the others, only the stretches
    whose every window occurs twice need sorting.
    """
    rows = rows.iloc[np.lexsort((rows["start"].to_numpy(), rows["doc_id"].to_numpy()))]
    bodies, doc, start = rows["body"].tolist(), rows["doc_id"].to_numpy(), rows["start"].to_numpy().astype(np.int64)
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    again = rows["body"].duplicated().to_numpy()
    owners, starts, ends = [doc[again]], [start[again]], [(start + sizes)[again]]
    doc, start, sizes = doc[~again], start[~again], sizes[~again]
    text = b"".join(body for body, gone in zip(bodies, again) if not gone)
    begins, lengths = _repeated_stretches(text, sizes, length)
    if len(begins):
        string = np.searchsorted(np.cumsum(sizes), begins, side="right")
        array = SuffixArray([text[a : a + n] for a, n in zip(begins.tolist(), lengths.tolist())], length)
        place, size = [], []
        for n, places in repeat_intervals(array, length):
            place += places
            size += [n] * len(places)
        own = array.string[np.array(place, np.int64)]
        # From a place in the sorted text to one in the document.
        shift = begins - (np.cumsum(lengths) - lengths) + (start - (np.cumsum(sizes) - sizes))[string]
        first = np.array(place, np.int64) + shift[own]
        owners.append(doc[string[own]])
        starts.append(first)
        ends.append(first + np.array(size, np.int64))
    return _merged(*map(np.concatenate, (owners, starts, ends)))


def _repeated_stretches(text: bytes, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretches of joined strings whose every window occurs at least twice."""
    hashes = _window_hashes(text, length)
    string = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(string[: len(hashes)] == string[length - 1 :])
    hashes = hashes[inside]
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    windows = inside[twice]
    # Windows of two strings are never neighbours, as those across their border are left out.
    new = np.flatnonzero(np.diff(windows, prepend=-2) > 1)
    return windows[new], np.diff(np.r_[new, len(windows)]) + (length - 1)


def _window_hashes(text: bytes, length: int) -> np.ndarray:
    """Hashes of all windows: of their first and last 64 bytes, which cover up to 128."""
    half = 1 << (length - 1).bit_length() - 1
    h = _hashes(np.frombuffer(text, np.uint8), half)
    n = len(text) - length + 1
    return h[:n] * np.uint64(BASE) + h[length - half :][:n]


def _search(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Collect whole groups up to a chunk of text, then search them together."""
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            spans = batch["end"] > 0
            yield batch.loc[spans, ["doc_id", "start", "end"]]
            batch = batch[~spans]
            waiting.append(batch)
            size += int(batch["body"].map(len).sum())
            if size >= CHUNK:
                rows = pd.concat(waiting, ignore_index=True)
                last = rows["key"] == rows["key"].iloc[-1]
                yield from _in_chunks(rows[~last], length)
                waiting = [rows[last]]
                size = int(waiting[0]["body"].map(len).sum())
        if waiting:
            yield from _in_chunks(pd.concat(waiting, ignore_index=True), length)

    return run


def _in_chunks(rows: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
    """Search whole groups, about a chunk of text at a time. ``rows`` are sorted by key."""
    if len(rows):
        keys = rows["key"].to_numpy()
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        before = np.cumsum(np.r_[0, np.fromiter(map(len, rows["body"]), np.int64, len(rows))])[first]
        cuts = first[np.flatnonzero(np.diff(before // CHUNK, prepend=-1))]
        for a, b in zip(cuts, [*cuts[1:], len(rows)]):
            yield _repeated(rows.iloc[a:b], length)


def removed_spans(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``spans``: the byte ranges to remove, of documents that have any.

    Null texts count as empty. Rows without a ``doc_id`` take no part. Rows that
    repeat an id with its text are one document. ``length`` is 64 to 128 bytes.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    settled = stage(_settled(_document_runs(docs, length), length), "repeat-runs")
    texts = _open_text(docs, settled.where("end = 0"), length)
    partly = texts.repartition("key").sortWithinPartitions("key").mapInPandas(
        _search(length), "doc_id long, start int, end int"
    )
    spans = settled.where("end > 0").select("doc_id", "start", "end").union(partly)
    return spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).cast(SPANS).alias("spans"))


def _kept(text: str | None, spans) -> tuple[bytes, int, int]:
    """What remains of a text, and the numbers of removed bytes and of gaps."""
    text = (text or "").encode()
    parts, at, gaps, removed, last = [], 0, 0, 0, -1
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if start > last:
            parts.append(text[at:start])
            gaps += 1
        removed += max(0, end - max(start, last))
        at = last = max(last, end)
    return b"".join([*parts, text[at:]]), removed, gaps


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    return docs.join(removed_spans(docs, length).withColumnRenamed("spans", "_spans"), "doc_id", "left")


def digests(docs: DataFrame, length: int) -> DataFrame:
    """A row per document: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the bytes that stay."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text, spans in zip(rows["text"].fillna(""), rows["_spans"]):
                kept, removed, gaps = _kept(text, spans)
                out.append((len(kept) + removed, removed, gaps, sha256(kept).hexdigest()))
            columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pd.DataFrame(out, columns=columns, index=rows.index).assign(doc_id=rows["doc_id"])

    return _with_spans(docs.select("doc_id", "text"), length).mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def cut(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; characters cut in half go with them.

    All rows and columns stay; null texts stay null.
    """
    columns = docs.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [
                None if pd.isna(t) else t if s is None else _kept(t, s)[0].decode(errors="ignore")
                for t, s in zip(rows["text"], rows["_spans"])
            ]
            yield rows[columns].assign(text=texts)

    return _with_spans(docs, length).mapInPandas(run, docs.schema)
