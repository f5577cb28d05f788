"""Small document tables made up for the tests."""

import random

WORDS = ["the", "of", "Über", "naïve", "data", "x", "long-er", "it's", "日本", "a b", "END", "42"]

ODD = [None, "", " \t\n\x0b\f\r ", "one", "\n\nlead and trail \n", "a\x00b", "é é", "🙂 🙂 x", "<|endoftext|>"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(300)) for _ in range(n))


def frame(spark, texts, **columns):
    """Documents with ids 3, 6, 9 ..., a source each, and columns whose names operators also use."""
    rows = [(3 * (i + 1), t, columns.get("source", ["s1", None, "S2", "s1"])[i % len(columns.get("source", [1] * 4))],
             "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size long")


def mixed_texts() -> list:
    """Odd texts, copies, near copies and one long text."""
    base = [prose(i, 5 + 17 * i) for i in range(12)]
    near = [t.replace(" ", "  ", 1) for t in base[:3]] + [base[9] + " more", "new " + base[10], base[11].upper()]
    return ODD + base + base[4:7] * 3 + near + [prose(99, 6000)]
