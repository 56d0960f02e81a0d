"""Small tables for the operators' tests. All texts are made up."""

import random

DOCS = "doc_id long, text string, source string, lang string, n_chars long"
# Names that the operators use inside; they must not get in each other's way.
CLASHING = "doc_id long, text string, id long, node long, component string, text_hash long, removed string, found string, row int, good boolean, kept string, label int"


def prose(seed: int, words: int, stop: int = 9) -> str:
    """Random words; a full stop after every ``stop`` words."""
    rng = random.Random(seed)
    out = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + "." * (i % stop == stop - 1) for i, w in enumerate(out))


def table(spark, rows, schema=DOCS):
    width = len(schema.split(","))
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], schema).repartition(3)


def odd_rows():
    """Null and empty texts, null ids, repeated rows, white space and a very long text."""
    long = prose(5, 30_000)
    return [(1, None), (2, ""), (None, "only one"), (None, None), (3, prose(1, 60)), (3, prose(1, 60)), (4, " \t\n "), (5, long), (6, long), (7, "É 漢字 🙂 İΣ")]
