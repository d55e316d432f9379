"""Sample texts for the tests. All words, insults, benchmark items and web pages are synthetic."""

import random

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]


def words(seed, count: int) -> list[str]:
    """Generate deterministic nonsense words, with little overlap between different seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count: int = 60) -> str:
    return " ".join(words(seed, count))


def lines(seed, count: int) -> list[str]:
    return [prose(f"{seed} {i}", 6) for i in range(count)]


# Covers nulls in each column; blank, very long and non-Latin text; and duplicate rows and IDs.
EDGE_CASE_DOCS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r\n ", "en", None),
    (None, prose("unnamed"), None, None),
    (5, "\n".join(lines("twice", 9)), "en", "web"),
    (5, "\n".join(lines("twice", 9)), "en", "web"),
    (6, prose("first of an id"), "fr", "books"),
    (6, prose("second of an id"), "fr", "books"),
    (7, "\n".join(lines("long", 8000)), "en", "books"),
    (8, "x" * 20_000, "en", "web"),
    (-9, "ÉCOLE Straße İ 東京タワー 🙂 a b ▁mark \x00 #*$ <|endoftext|>", "de", "web"),
    (10, "One", "en", "web"),
    (11, "one\nTWO\n", "en", "web"),
]
