"""Byte-level BPE by tree reduction.

A text is halved until a part is short enough to encode at once. Two encoded
halves join by encoding anew a window around the cut. The window grows to both
sides until it ends at a blank between a letter or digit and a visible
character: the split pattern always cuts there, whatever stands further off, so
the tokens outside the window are those of the whole text. Decoding joins bytes
up the same tree.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SAFE_CUT = re.compile(r"(?<=[^\W_]) (?=\S)")
LEAF = 8192


class TreeEncoder:
    """Encodes and decodes with a rank file; ``leaf`` is the longest part, in characters, encoded at once."""

    def __init__(self, ranks: bytes, leaf: int = LEAF):
        import tiktoken

        table = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks.splitlines() if line)}
        self.coding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.leaf = max(1, leaf)
        self.names = [str(i) for i in range(self.coding.n_vocab)]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.coding.encode_ordinary(text)
        cut = len(text) // 2
        left, right = self.encode(text[:cut]), self.encode(text[cut:])
        start, end = self._window(text, cut)
        # As the window's ends are cuts in any context, its parts are whole tokens of either half.
        before = len(left) - len(self.coding.encode_ordinary(text[start:cut]))
        after = len(self.coding.encode_ordinary(text[cut:end]))
        return left[:before] + self.coding.encode_ordinary(text[start:end]) + right[after:]

    @staticmethod
    def _window(text: str, cut: int) -> tuple[int, int]:
        """The nearest safe cuts on both sides, or the ends of the text."""
        reach = 32
        while True:
            low = max(0, cut - reach)
            found = [m.start() for m in SAFE_CUT.finditer(text, low, cut)]
            if found or not low:
                break
            reach *= 2
        after = SAFE_CUT.search(text, cut)
        return found[-1] if found else 0, after.start() if after else len(text)

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.coding.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> TreeEncoder:
    fs, file = pafs.FileSystem.from_uri(path)
    with fs.open_input_file(file) as f:
        return TreeEncoder(f.read())


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode every ``text`` with the rank file ``ranks``, without special tokens.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined
    by blanks) and ``decoded_sha256``. Null texts count as empty: no tokens.
    Every row, repeated or without a ``doc_id``, gives one row.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = _encoder(ranks)
        digest = lambda b: sha256(b).hexdigest()
        for rows in batches:
            out = []
            for text in rows["text"].fillna(""):
                ids = tree.encode(text)
                joined = " ".join([tree.names[i] for i in ids])
                out.append((len(ids), digest(joined.encode()), digest(tree.decode(ids))))
            result = pd.DataFrame(out, columns=["n_tokens", "ids_sha256", "decoded_sha256"], index=rows.index)
            yield result.assign(doc_id=rows["doc_id"])

    # As text, since a null among numbers would make them all floating.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, n_tokens long, ids_sha256 string, decoded_sha256 string"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))
