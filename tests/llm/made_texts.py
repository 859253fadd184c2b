"""Texts made up for the tests, from small invented vocabularies."""

import random

WORDS = {
    "en": "the of and that stone river would there which light under tree people water".split(),
    "de": "der und nicht über straße schön wald fluss zwischen licht stein zeit wasser baum".split(),
}


def make_text(seed: int, lang: str = "en", words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", "er", "."]) for _ in range(words))
