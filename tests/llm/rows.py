"""Small invented documents for the tests of the corpus operators."""

import random

WORDS = {
    "en": "the house and water under light with morning that river stands open for every child who reads there".split(),
    "de": "der schnelle und über strasse nicht wasser zwischen brücke heute schön können wir auch möchten zeit".split(),
    "fr": "le château est très près de la rivière où nous mangeons avec quelques amis français déjà là toujours".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(language: str, words: int, seed: int) -> str:
    pick = random.Random(f"{language}{seed}")
    return " ".join(pick.choice(WORDS[language]) for _ in range(words))


def odd_rows():
    """Nulls, empty and blank texts, a very long text, repeated rows and a row without an id."""
    long_text = prose("en", 60_000, 1)
    return [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", None, 4), (4, "4711 !!", None, "b", 7),
        (5, long_text, "en", "a", len(long_text)), (6, "one two three", "en", "a", 13), (6, "one two three", "en", "a", 13),
        (None, "one two three four", None, "b", 18), (7, "Ünïcödé \U0001f600 日本語 \x00 end", None, "b", 20),
    ]
