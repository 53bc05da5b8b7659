"""Flat token files: unsigned ids, with 64-bit document offsets beside them.

A dataset is a folder of numbered parts. Part ``n`` has three files:
``n.ids`` (all ids of its documents, one after the other), ``n.offsets``
(where each document starts, one more entry than documents) and ``n.docs``
(their ids). Parts follow each other in ``doc_id`` order, so a prefix sum over
the parts' lengths places every token of the corpus. An id takes two bytes if
the whole vocabulary fits in them, else four.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgermatch.llm.tokens import encoder, text_blocks
from ledgermatch.sources.staging import stage

KINDS = ("ids", "offsets", "docs")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``text`` by ``doc_id`` order into token files under ``path``.

    ``path`` must be on storage that all executors share. Each document ends
    with ``end_id``; a null or empty text is that id alone. Rows without a
    ``doc_id`` have no place in the order and are left out; repeated ids stand
    side by side. Returns a row per part: ``part``, ``docs``, ``tokens`` and
    ``id_bytes``. A task that runs again writes the same part anew and then puts
    it in place.
    """
    ordered = (
        docs.select("doc_id", "text").where("doc_id is not null")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = TaskContext.get()
        part = context.partitionId()
        fs, root = pafs.FileSystem.from_uri(path)
        fs.create_dir(root, recursive=True)
        own = {k: f"{root}/{part:06d}.{k}" for k in KINDS}
        temporary = {k: f"{f}.{context.taskAttemptId()}" for k, f in own.items()}
        words = encoder(tokenizer, False)
        id_bytes = 2 if max(words.largest_id, end_id) < 2**16 else 4
        end, total, n = np.array([end_id], "<u4").tobytes(), 0, 0
        files = {k: fs.open_output_stream(f) for k, f in temporary.items()}
        files["offsets"].write(np.zeros(1, "<u8").tobytes())
        for rows in batches:
            texts = rows["text"].fillna("").tolist()
            files["docs"].write(rows["doc_id"].to_numpy("<i8").tobytes())
            for i, j in text_blocks(texts):
                encoded = [ids + end for ids in words.encode(texts[i:j])]
                ends = total + np.cumsum([len(ids) // 4 for ids in encoded])
                files["ids"].write(np.frombuffer(b"".join(encoded), "<u4").astype(f"<u{id_bytes}").tobytes())
                files["offsets"].write(ends.astype("<u8").tobytes())
                total, n = int(ends[-1]), n + len(encoded)
        for k, f in files.items():
            f.close()
            fs.move(temporary[k], own[k])
        yield pd.DataFrame({"part": [part], "docs": [n], "tokens": [total], "id_bytes": [id_bytes]})

    return stage(ordered.mapInPandas(write, "part int, docs long, tokens long, id_bytes int"), "token-parts")


def _open(path: str, part: int, kind: str, number: str) -> np.ndarray:
    """One file as an array: mapped into memory on a mounted file system, else read."""
    fs, root = pafs.FileSystem.from_uri(path)
    file = f"{root}/{part:06d}.{kind}"
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(file, number, "r") if fs.get_file_info(file).size else np.zeros(0, number)
    with fs.open_input_file(file) as f:
        return np.frombuffer(f.read(), number)


def read_token_files(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """A row per document: ``doc_id``, ``start`` (tokens before it), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as 32-bit numbers, whatever they take in the file.
    """
    # One row per file, not per document.
    listed = parts.orderBy("part").collect()
    bases = accumulate((r.tokens for r in listed), initial=0)
    rows = [(r.part, base, r.id_bytes) for r, base in zip(listed, bases)]
    placed = spark.createDataFrame(rows, "part int, base long, id_bytes int").repartition(max(1, len(rows)), "part")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, base, id_bytes in zip(batch["part"], batch["base"], batch["id_bytes"]):
                numbers = (f"<u{id_bytes}", "<u8", "<i8")
                ids, offsets, docs = (_open(path, part, k, n) for k, n in zip(KINDS, numbers))
                at = offsets.astype("int64")
                for i in range(0, len(docs), 10_000):
                    a = at[i : i + 10_001]
                    crc = [zlib.crc32(ids[p:q].astype("<u4")) for p, q in zip(a[:-1], a[1:])]
                    yield pd.DataFrame({
                        "doc_id": docs[i : i + 10_000], "start": base + a[:-1], "n_tokens": np.diff(a), "ids_crc32": crc
                    })

    return placed.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
