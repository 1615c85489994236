"""Groups of spelling variants, found among the sorted rotations of all words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ends a word inside its rotations; words don't hold it.
END = "$"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """(doc_id, word): every run of Latin letters of at least this length, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, UPPER.lower()))


def _rotations(words: DataFrame) -> DataFrame:
    """(key, skipped, n): each rotation of each word, whole (nothing skipped) and without its last character.

    A rotation that starts behind a character ends with it, so the key without
    that character is the same for every word that has another one, or none, there.
    """
    twice, size = F.concat("word", F.lit(END), "word"), F.length("word")
    turned = words.select("n", F.explode(F.transform(F.sequence(F.lit(1), size + 1), lambda k: F.substring(twice, k, size + 1))).alias("key"))
    cut = F.substring("key", F.lit(1), F.length("key") - 1)
    last = F.substring("key", -1, 1)
    whole, open_ended = F.struct("key", F.lit("").alias("skipped")), F.struct(cut.alias("key"), last.alias("skipped"))
    both = F.when(last == END, F.array(whole)).otherwise(F.array(whole, open_ended))
    return turned.select("n", F.explode(both).alias("r")).select("r.key", "r.skipped", "n")


def _neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, best): what each group of equal keys adds to a word; best is its commonest partner there.

    A group has one word for each skipped character, so the alphabet bounds it. A
    removed character that repeats the one before it could as well be that one; such a pair
    counts under the first of them only.
    """
    key, whole = F.split("key", r"\$"), F.col("skipped") == ""
    word = F.concat(F.get(key, F.lit(1)), "skipped", F.get(key, F.lit(0)))
    member = F.struct((-F.col("n")).alias("order"), word.alias("word"), whole.alias("whole"), (F.col("skipped") == F.substring("key", -1, 1)).alias("repeats"))
    groups = _rotations(words).repartition("key").groupBy("key").agg(F.sort_array(F.collect_list(member)).alias("all")).where("size(all) > 1")
    apart = lambda x, y: (x["whole"] & y["repeats"]) | (x["repeats"] & y["whole"])
    # a word is apart from itself and one other at most, so its best partner is among the first three
    members = groups.select("all", F.slice("all", 1, 3).alias("top"), F.explode("all").alias("own"))
    own = F.col("own")
    best = F.get(F.filter("top", lambda x: (x["word"] != own["word"]) & ~apart(x, own)), F.lit(0))
    unlinked = F.when(own["whole"] | own["repeats"], F.exists("all", lambda x: apart(x, own)).cast("long")).otherwise(0)
    found = members.select(own["word"].alias("word"), (F.size("all") - 1 - unlinked).alias("n_near"), F.struct(best["order"].alias("order"), best["word"].alias("word")).alias("best"))
    return found.where("n_near > 0")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of ``forms(word, form)``; every step doubles the distance followed."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, factor: int = 10) -> DataFrame:
    """The accepted form of every word that looks like a misspelling of a much commoner one.

    ``words(word)`` has a row per occurrence; null words are ignored and words must not hold ``$``. Words of at
    least ``least_length`` characters and ``least_count`` occurrences take part. Two words are near if one inserted,
    deleted or replaced character turns one into the other. A word's form is its commonest near word (ties: the first
    in code-point order), if that one is at least ``factor`` times as common; factor is 2 or more.

    Returns word, form (null if none), root (where the forms lead in the end; the word itself if it has
    none), n (occurrences), n_near (near words) and form_n (occurrences of the form).

    All rotations of the words meet by key (see ``_rotations``), so near words are found
    without comparing pairs, whatever their number and wherever the edit is.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    no_best = F.lit(None).cast("struct<order: bigint, word: string>")
    rows = counted.select("word", "n", F.lit(0).cast("long").alias("n_near"), no_best.alias("best"))
    near = _neighbours(counted).select("word", F.lit(None).cast("long").alias("n"), F.col("n_near").cast("long"), "best")
    merged = rows.union(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    chosen: Column = -F.col("best.order") >= factor * F.col("n")
    placed = merged.select("word", "n", "n_near", F.when(chosen, F.col("best.word")).alias("form"), F.when(chosen, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = _roots(placed.where("form IS NOT NULL"))
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
