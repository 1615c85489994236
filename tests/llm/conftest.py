import random

import pytest

TEXT = "doc_id long, text string, lang string, source string, n_chars long"


def near_copies(seed=5, n=120):
    """Made-up documents: random words, exact and edited copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ka", "Lu", "mé", "zo") for b in ("ri", "ta", "N7") for c in ("s", "x", "ß", "")]
    text = lambda size: " ".join(rng.choice(words) + rng.choice(["", "", ".", "\n"]) for _ in range(size))
    passage, out = text(30), []
    for k in range(n):
        kind = rng.random()
        if out and kind < 0.25:
            t = rng.choice(out)
        elif out and kind < 0.6:
            parts = rng.choice(out).split(" ")
            parts[rng.randrange(len(parts))] = "edited"
            t = " ".join(parts)
        else:
            t = text(rng.choice([1, 2, 5, 40, 120]))
        out.append(t if rng.random() > 0.2 else t + passage)
    out += [None, "", " \n ", "x" * 300, "ab" * 4000, "\x00 nul " * 20, "é" * 60, "é" * 60]
    ids = rng.sample(range(1000), len(out))
    return list(zip(ids, out))


@pytest.fixture(scope="session")
def texts():
    return near_copies()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The made-up documents as a table, with columns whose names the operators also use inside."""
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", k, -1, "x") for k, t in texts]
    return spark.createDataFrame(rows, TEXT + ", id int, node string").repartition(5)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], TEXT)
