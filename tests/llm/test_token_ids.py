"""Token ids of single words put together against those of whole texts."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm import packing


def test_random_texts_get_the_ids_of_the_tokenizer():
    path = packing.default_tokenizer()
    with open(path, encoding="utf-8") as file:
        source = file.read()
    whole, by_word = Tokenizer.from_str(source), packing.WordTokens(source)
    rng = random.Random(5)
    letters = ["a", "B", "z", "İ", "I", "ı", "ß", "É", "e\u0301", "Σ", "ς", "7", "\u0307", "中", "'", ".", ",", "!", "-", "$", " ", " ", "\n"]
    texts = ["İSTANBUL'DAKİ.", "DAKİ, İ! İ", *("".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(4000))]
    for text in texts:
        ids = np.frombuffer(by_word(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)
