"""Small corpora with odd rows; all texts are made up for the tests."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, kept int"


def documents():
    """Copies, near copies, blanks, nulls, repeated rows and one long text; two extra columns clash with results."""
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "so", "ti", "vu", "xe", "zo")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 60))) for _ in range(25)]
    rows = list(texts)
    for text in texts[:8]:                       # near copies at different distances
        for changes in (1, 2, 4):
            parts = text.split(" ")
            for _ in range(changes):
                parts[rng.randrange(len(parts))] = "changed"
            rows.append(" ".join(parts))
    rows += [texts[0], texts[0].replace(" ", "\n\t"), texts[1].upper(), "Ka ra", "ka  RA", "one", "", " \n ", None,
             "...!!", "Ünï çödé été été", "<|endoftext|> it's 3.14 é   x", " ".join(words * 400)]
    table = [(k, text, None if k % 9 == 0 else "aa", None if k % 7 == 0 else f"s{k % 4}", 1, "x", 5)
             for k, text in enumerate(rows)]
    return table + [(None, texts[2], "aa", "s1", 1, "x", 5), table[3]]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
