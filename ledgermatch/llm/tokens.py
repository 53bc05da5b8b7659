"""Fast exact encoding with subword vocabularies by remembering words.

Both vocabularies split a text before they merge anything, and never join
pieces across certain blanks. So a text's ids are those of its words, one after
the other, and each worker encodes a word only when it first meets it.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

# After so many words a worker sets its memory aside and starts another. Words
# met again move over from the one set aside; the rest go with the next change.
REMEMBERED = 600_000

# Letters without decompositions or odd cases, then marks that split off as one piece;
# after a line end, which is a piece too, the same again.
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]+", "[!#$%&*,.:;?|]+"
PLAIN_WORD = re.compile(f"( ?{_LETTERS})({_MARKS})?(?:(\n)({_LETTERS})({_MARKS})?)?")


class WordwiseEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizer file.

    ``leading_blank`` tells whether a word's ids depend on the blank before it,
    as in byte-level vocabularies; otherwise white space is dropped.
    """

    def __init__(self, path: str, leading_blank: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Strings like <|endoftext|> inside a text are ordinary text.
        self.tokenizer.encode_special_tokens = True
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self.leading_blank = leading_blank
        self.known: dict[str, bytes] = {}
        self.set_aside: dict[str, bytes] = {}
        # How byte-level vocabularies spell the characters of plain words.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in (10, *range(32, 256))}

    def words(self, text: str) -> list[str]:
        """Parts of ``text`` that encode independently of each other."""
        if not self.leading_blank:
            # Python alone takes these four control characters for white space.
            return re.split(r"[ \t-\r]+", text) if re.search(r"[\x1c-\x1f]", text) else text.split()
        # A blank before a visible character always begins a piece.
        parts = re.split(r" (?=\S)", text) if re.search(r" (?:\s|$)", text) else text.split(" ")
        return [parts[0], *(" " + p for p in parts[1:])]

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of plain letters, of marks or of a line end, which the merges see as it is."""
        if piece not in self.known:
            spelled = (piece if self.leading_blank else piece.lower()).translate(self.spelling)
            self.known[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        return self.known[piece]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.words(t) for t in texts]
        needed = set().union(*split)
        new = needed.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.set_aside, self.known = self.known, {}
            new = needed
        other = []
        for word in new:
            if ids := self.set_aside.get(word):
                self.known[word] = ids
            elif plain := PLAIN_WORD.fullmatch(word):
                self.known[word] = b"".join([self._piece(p) for p in plain.groups() if p])
            else:
                other.append(word)
        for i in range(0, len(other), 10_000):
            part = other[i : i + 10_000]
            for word, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = array("I", e.ids).tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def encoder(path: str, leading_blank: bool) -> WordwiseEncoder:
    """The worker's own encoder for ``path``, kept from task to task."""
    return WordwiseEncoder(path, leading_blank)


def text_blocks(texts, characters: int = 4_000_000):
    """Ranges of ``texts`` of at most so many characters, or of one longer text."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if i > start and size + len(t) > characters:
            yield start, i
            start, size = i, 0
        size += len(t)
    if len(texts) > start:
        yield start, len(texts)
