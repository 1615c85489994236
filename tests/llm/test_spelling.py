from collections import Counter

from voltlake.llm.spelling import spelling_variants, word_occurrences


def one_edit(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_variants(occurrences: list[str], least_length: int, least_count: int, factor: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(occurrences).items() if len(w) >= least_length and n >= least_count}
    cuts = {w: {w} | {w[:k] + w[k + 1 :] for k in range(len(w))} for w in counts}
    sharing: dict[str, set[str]] = {}  # two words that are one edit apart share a string with a character less, or one is that string
    for w in counts:
        for cut in cuts[w]:
            sharing.setdefault(cut, set()).add(w)
    near = {w: sorted((-counts[v], v) for v in set().union(*(sharing[c] for c in cuts[w])) if one_edit(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= factor * counts[w] else None for w in counts}

    def root(word: str) -> str:
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def rows(spark, words: list[str | None], **options) -> set[tuple]:
    table = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    found = [tuple(r) for r in spelling_variants(table, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equal_to_comparing_all_pairs(spark):
    # made-up words: edits at both ends, doubled letters, ties, chains of forms, and letters outside ASCII
    base = ["kettles", "aabbaab", "çaéaéaé", "letters", "lettersletters"]
    words = [w for w in base for _ in range(120)]
    for w in base:
        for k in range(len(w) + 1):
            words += [w[:k] + w[k + 1 :]] * 3 + [w[:k] + "é" + w[k + 1 :]] * 12 + [w[:k] + w[k - 1 : k] + w[k:]] * (2 + k % 2)
    words += ["kettlesé"] + ["kettleé" + "s"] * 11 + ["aaaaaaa"] * 40 + ["aaaaaaaa"] * 4 + ["kettlys"] * 30 + ["kettlysa"] * 4 + ["short"] * 9
    expected = plain_variants(words, 6, 2, 3)
    assert any(root != form for _, form, root, *_ in expected if form)
    assert rows(spark, words + [None], least_length=6, factor=3) == expected


def test_no_words(spark):
    assert rows(spark, []) == set()
    assert rows(spark, [None, "", "lonely word", "short", "short"]) == set()


def test_occurrences_keep_accented_capitals(spark):
    docs = spark.createDataFrame([(1, "The ÉTÉ×x, a-b\nthe"), (2, None), (None, "Ω abcΩdef"), (3, "")], "doc_id long, text string")
    assert sorted(w for _, w in word_occurrences(docs).collect()) == sorted(["the", "ÉtÉ×x", "a", "b", "the", "abc", "def"])
    assert [w for _, w in word_occurrences(docs, 4).collect()] == ["ÉtÉ×x"]
