"""The word-remembering encoder against the tokenizer itself."""

import os

import numpy as np
import pytest

from ledgermatch.llm import tokens

# Texts made up for the test: blanks and line ends in odd places, marks, digits, other scripts.
TEXTS = [
    "", " ", "\n", "One line.\nAnother one, longer!\nThird", "end.\n\nGap", "a \nb", "a\n b", "a\nb \n", "x.\ny.\nz",
    "don't.\nIt's", "Élan,\nÉtude?", "cost$\n$cost", "a\r\nb", "12.\nab", "two  blanks   three", "日本\nhana", "<|endoftext|>",
]


@pytest.mark.parametrize("name, leading_blank", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_ids_equal_the_tokenizers_also_after_memory_turns_over(monkeypatch, name, leading_blank):
    monkeypatch.setattr(tokens, "REMEMBERED", 8)
    encoder = tokens.WordwiseEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name), leading_blank)
    for texts in ([t] for t in TEXTS * 2):
        want = encoder.tokenizer.encode(texts[0], add_special_tokens=False).ids
        assert encoder.encode(texts) == [np.array(want, "<u4").tobytes()]
