"""Small tables that the tests of the text operators build."""

import random

WORDS = ("lantern", "Harbour", "quiet", "maple", "of", "the", "river", "stone", "walks", "under", "Été", "ночь", "and", "seven",
         "copper", "bright", "tea", "window", "garden", "long", "paper", "cloud", "north", "salt", "field", "bell", "over", "a")
SCHEMA = "doc_id long, text string, source string, digest string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(("", "", "", ",", ".")) for _ in range(words))


def documents(spark, extra=()):
    """Prose with exact copies (also in other white space), near copies, null, empty and blank texts,
    null sources, and a column named like one that the operators use inside."""
    rows = [(i, prose(i, 60 + 7 * i), f"s{i % 4}", None) for i in range(40)]
    rows += [(100 + i, prose(3, 81).replace(" ", "\n", i), "s0", "x") for i in range(12)]
    rows += [(200 + i, prose(5, 95) + f" end {i}", None, "x") for i in range(8)]
    rows += [(300, None, "s1", None), (301, "", None, None), (302, " \n\t", "s2", None), (303, "two words", "s3", None)]
    return spark.createDataFrame([*rows, *extra], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
