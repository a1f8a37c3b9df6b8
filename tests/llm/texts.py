"""Small made-up documents with the odd cases that every text operator has to take."""

import random

SCHEMA = "doc_id long, text string, source string, fp string, key int"


def documents():
    """Rows (id, text, source, and two columns whose names clash with what operators use inside)."""
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abdeéiklmnoß") for _ in range(rnd.randrange(1, 9))) for _ in range(150)]

    def prose(n):
        return "".join(rnd.choice(words) + rnd.choice("   \n\t") for _ in range(n))

    base = [prose(rnd.randrange(1, 120)) for _ in range(60)]
    passage = "One passage of a good hundred bytes that many of these made-up documents quote word for word, É included. " * 2
    texts = [None, "", " \n\t ", "A", "a b", "Same line\nother", prose(20_000), "!" * 3000, "ab" * 400, *base, *base[:10]]
    texts += [f"{base[3]} {i}" for i in range(12)]
    texts += [f"  SAME line \n{base[i]}{passage}{base[i + 1]}\nsame Line" for i in range(15)]
    texts += [base[5].replace(" ", "\n")] * 3 + [passage[:99], passage[:100], passage[1:101], passage + passage]
    order = list(range(len(texts)))
    rnd.shuffle(order)
    rows = [(3 * i, texts[t], None if t % 11 == 0 else f"s{t % 4 if t % 3 else 0}", "x", t) for i, t in enumerate(order)]
    return rows


def frame(spark, rows, schema=SCHEMA, parts=5):
    """The rows over several partitions; ``parts`` differ in which documents meet in one task."""
    return spark.createDataFrame(rows, schema).repartition(parts, "doc_id") if rows else spark.createDataFrame([], schema)
