"""Secret scans: known patterns, then strings that do not compress in a sensitive context.

After the patterns, strings of mixed characters near words such as "token" are
measured: a zstandard compressor is primed with identifiers common in such
places and with the text around the string. The bytes that the string still adds
tell how new it is. Names and prose repeat what is there; random keys do not.
Names made of ordinary words are left out from the start, as they may stand in a
single document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

SENSITIVE = re.compile(r"passw|secret|token|api_?key|credential|private|bearer|auth", re.ASCII | re.IGNORECASE)
HINTS = ("passw", "secret", "token", "key", "credential", "private", "bearer", "auth")
SHORTEST = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
# Ends a sensitive context.
WORD = re.compile(r"[^\W\d_]{3,}")
# The rest of a key file whose last line is too short to be measured.
LAST_LINE = re.compile(r"(?:\s|\\[nr])+([A-Za-z0-9+/=]{1,15})(?=(?:\s|\\[nr])+-----END )")
# What a name in source code is made of, and letters that no word has.
SEPARATORS = re.compile(r"[_/=+-]+")
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
UNSPOKEN = re.compile(r"[^aeiouy]{5}|[aeiouy]{5}|^[^aeiouy]+$", re.IGNORECASE)
IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{3,30}")
# Characters of text on either side that count as surroundings.
AROUND = 200
# Added compressed bytes for each character from which a string counts as new.
NOVELTY = 0.6

Span = tuple[int, int, str]


def pattern_spans(text: str, lower: str) -> list[Span]:
    """Matches of the three patterns as (start, end, kind)."""
    found = []
    if any(h in lower for h in HINTS[:4]):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def _sensitive_places(text: str, lower: str) -> Iterator[re.Match]:
    return SENSITIVE.finditer(text) if any(h in lower for h in HINTS) else iter(())


def _mixed(string: str) -> bool:
    """Whether letters come with digits, or small with capital letters after the first."""
    return any(c.isdigit() for c in string) and any(c.isalpha() for c in string) or (
        any(c.islower() for c in string) and any(c.isupper() for c in string[1:])
    )


def _words(name: str) -> list[str]:
    """Parts of four letters or more that can be spoken, as names in source code are made of."""
    return [p for p in PART.findall(name) if len(p) > 3 and not UNSPOKEN.search(p)]


def may_be_secret(string: str) -> bool:
    """Whether some piece of a string has mixed characters and is not a name.

    Names may hold one number, and words make up half of their letters or more. A
    random string of 24 characters or more is hardly ever taken for one.
    """

    def name(piece: str) -> bool:
        numbers = re.findall(r"\d+", piece)
        return len(numbers) < 2 and 2 * sum(map(len, _words(piece))) >= len(piece) - sum(map(len, numbers))

    return any(len(piece) > 7 and _mixed(piece) and not name(piece) for piece in SEPARATORS.split(string))


def added_bytes(string: str, surroundings: str, identifiers: bytes) -> int:
    """Compressed size of ``string`` for a compressor that knows the rest, over that of nothing."""
    known = zstandard.ZstdCompressionDict(identifiers + surroundings.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
    return len(compressor.compress(string.encode())) - len(compressor.compress(b""))


def _overlap(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test of whether any of ``spans`` shares characters with a range."""
    spans = sorted(spans)
    starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    return test


def novel_spans(text: str, lower: str, taken: list[Span], identifiers: bytes, novelty: float = NOVELTY) -> list[Span]:
    """Strings in a sensitive context that hardly compress, outside the spans ``taken``.

    The context reaches ``AROUND`` characters to both sides of a sensitive word. From
    each secret in it, it runs on to the next string on either side, unless words
    stand between them: so it covers all lines of a key file and all parts of a token.
    """
    places = [m.span() for m in _sensitive_places(text, lower)]
    if not places:
        return []
    near, known = _overlap(places), _overlap([(a, b) for a, b, _ in taken])
    strings = [m.span() for m in CANDIDATE.finditer(text) if may_be_secret(m[0])]

    def new(start: int, end: int) -> bool:
        string = text[start:end]
        # A key is no less new for standing there twice.
        around = (text[max(0, start - AROUND) : start] + "\n" + text[end : end + AROUND]).replace(string, "")
        return added_bytes(string, around, identifiers) >= novelty * len(string)

    def secrets_in(start: int, end: int) -> list[tuple[int, int]]:
        """The string if it is new, or else its new parts between sensitive words."""
        if new(start, end):
            return [(start, end)]
        words = [m.span() for m in SENSITIVE.finditer(text, start, end)]
        parts = zip([start, *(b for _, b in words)], [*(a for a, _ in words), end]) if words else ()
        return [(a, b) for a, b in parts if b - a >= SHORTEST and may_be_secret(text[a:b]) and new(a, b)]

    found: list[tuple[int, int]] = []
    waiting = [i for i, (start, end) in enumerate(strings) if near(start - AROUND, end + AROUND)]
    seen = set(waiting)
    while waiting:
        i = waiting.pop()
        start, end = strings[i]
        if not known(start, end):
            own = secrets_in(start, end)
            if not own:
                continue
            found += own
        if last := LAST_LINE.match(text, end):
            found.append(last.span(1))
        for j, gap in ((i - 1, (strings[i - 1][1], start)), (i + 1, (end, strings[min(i + 1, len(strings) - 1)][0]))):
            if 0 <= j < len(strings) and j not in seen and not WORD.search(text, *gap):
                seen.add(j)
                waiting.append(j)
    return [(start, end, "novel") for start, end in found]


def identifier_dictionary(docs: DataFrame, size: int = 2000) -> bytes:
    """The ``size`` words that most documents have near sensitive words, the commonest last.

    Names count whole and by the words in them. Strings that could be secrets
    themselves give no words, however many documents have them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words: Counter = Counter()
            for text in rows["text"].fillna(""):
                near: set[str] = set()
                if places := [m.span() for m in _sensitive_places(text, text.lower())]:
                    text = CANDIDATE.sub(lambda m: " " * len(m[0]) if may_be_secret(m[0]) else m[0], text)
                for start, end in places:
                    names = IDENTIFIER.findall(text, max(0, start - AROUND), end + AROUND)
                    near.update(names, *map(_words, names))
                words.update(near)
            if words:
                yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    counts = docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(size).collect()
    return " ".join(r.word for r in reversed(top)).encode()


def find(text: str, identifiers: bytes) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans, in order of start and then of kind."""
    lower = text.lower()
    base = pattern_spans(text, lower)
    order = lambda s: (s[0], KINDS.index(s[2]))
    return sorted(base, key=order), sorted(base + novel_spans(text, lower, base, identifiers), key=order)


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """A row per document with its secrets: counts by pattern, a digest of the pattern spans, and all spans.

    Spans are ``kind:start:end`` in characters, the end exclusive. Null and
    empty texts have none. Repeated rows give a row each; an empty table gives
    an empty result.
    """
    identifiers = identifier_dictionary(docs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows["text"].fillna(""):
                base, spans = find(text, identifiers)
                n = Counter(kind for _, _, kind in base)
                digest = sha256(joined(base).encode()).hexdigest()
                out.append((n["assign"], n["access"], n["hex"], digest, joined(spans)))
            columns = ["n_assign", "n_access", "n_hex", "base_sha256", "spans"]
            yield pd.DataFrame(out, columns=columns, index=rows.index).assign(doc_id=rows["doc_id"])

    # As text, since a null among numbers would make them all floating.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def redact(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping ones by one mark.

    Null and empty texts stay as they are, and so do all other columns.
    """
    identifiers = identifier_dictionary(docs)

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for start, end, _ in find(text, identifiers)[1]:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            columns["text"] = pa.array([clean(t) for t in columns["text"].to_pylist()], columns["text"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, docs.schema)
