"""Fuzzy line deduplication with DataFrame functions only."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.llm.linking import link_buckets, small

#: Keys of a line in each of its size classes.
KEYS = 24
#: Characters in the strings that keys are made of, at most.
LONGEST = 13
#: Lines shorter than this have strings at every character, longer ones where a word starts.
SHORT = 128
#: Runs of what separates words inside a line: everything in ASCII but letters and digits.
SEPARATORS = r"[\p{Punct}\p{Cntrl} &&[^\n]]+"
#: A line's place as one number: doc_id times this plus the line's number.
LINES = 10_000_000_000


def plain(text: Column) -> Column:
    """Lower-case words with a blank between them; line breaks stay."""
    return F.regexp_replace(F.lower(text), SEPARATORS, " ")


def split_lines(docs: DataFrame, text: Column) -> DataFrame:
    """(id, pos, place, raw) of every line of ``text``."""
    place = (F.col("id").cast("decimal(28,0)") * LINES + F.col("pos")).cast("decimal(38,0)")
    return docs.select("id", F.posexplode(F.split(text, "\n", -1)).alias("pos", "raw")).withColumn("place", place)


def most_edits(size: Column, similarity: float) -> Column:
    """Edits that a pair of lines may need if the longer one has ``size`` characters; exact for decimal similarities."""
    return F.floor(F.lit(1 - Decimal(str(similarity))) * size).cast("int")


def line_keys(norm: Column, similarity: float) -> Column:
    """Keys of which two lines with at least this edit similarity most likely share one.

    Edits leave runs of characters as they were. Of all strings of a fixed length in
    a line, those with the smallest hashes become keys, so lines with a string in
    common tend to choose the same. Size classes double: longer lines use
    longer strings, as common ones would bring unrelated lines together. A line whose
    partner may be in a smaller class has keys there too. Long lines only use strings
    that start with a word, unless their words are very long.
    """
    size = F.length(norm)
    own, least = (F.length(F.bin(x.cast("long"))) for x in (size, size - most_edits(size, similarity)))
    wordy = 12 * (1 + size - F.length(F.replace(norm, F.lit(" "), F.lit("")))) > size
    keys = []
    for down in range(1 + math.ceil(-math.log2(similarity))):
        level = own - down
        width = F.greatest(F.lit(1), F.least(F.lit(LONGEST), 2 * level - 4))
        starts = F.when(wordy & (level > SHORT.bit_length() - 1), "(?:^| )").otherwise("")
        strings = F.regexp_extract_all(norm, F.concat(starts, F.lit("(?=(.{"), width.cast("string"), F.lit("}))")), F.lit(1))
        # a function of the string alone: anything else here would be worked out again for every string
        chosen = F.slice(F.sort_array(F.array_distinct(F.transform(strings, lambda x: F.xxhash64(x)))), 1, KEYS)
        other = level >= least if down == 0 else (level >= least) & (2 * level - 4 < LONGEST)  # the longest strings serve several classes
        keys.append(F.when(other, chosen).otherwise(F.array().cast("array<long>")))
    return F.array_distinct(F.concat(*keys))


def keyed_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """(id, pos, place, line, size, keys) of every line with a word in ``docs(id, text)``; line is a hash of the words in order."""
    lines = split_lines(docs, plain(F.col("text"))).select("id", "pos", "place", F.trim("raw").alias("norm")).where("norm <> ''")
    return lines.select("id", "pos", "place", F.xxhash64("norm").alias("line"), F.length("norm").alias("size"), line_keys(F.col("norm"), similarity).alias("keys"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(id, gone): places of the lines to remove from each document that has any."""
    placed = keyed_lines(docs.where("id IS NOT NULL"), similarity).checkpoint()
    kinds = placed.groupBy("line").agg(F.min("place").alias("first"), F.any_value("size").alias("size"), F.any_value("keys").alias("keys")).checkpoint()
    keyed = kinds.select(F.explode("keys").alias("key"), F.col("line").alias("node"))

    def confirm(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
        wanted = kinds.join(ends, "line").select("line", F.col("first").alias("place")).checkpoint()
        found = split_lines(docs, F.col("text")).join(small(wanted), "place").select("line", F.trim(plain(F.col("raw"))).alias("norm"))
        texts = found.where(F.xxhash64("norm") == F.col("line")).dropDuplicates(["line"])
        both = pairs.join(texts.toDF("a", "s"), "a").join(texts.toDF("b", "t"), "b")
        most = most_edits(F.greatest(F.length("s"), F.length("t")), similarity)
        return both.withColumn("most", most).where("levenshtein(s, t, most) >= 0")

    near = lambda x, y: F.abs(x - y) <= most_edits(F.greatest(x, y), similarity)
    meeting = lambda x, y: F.array_min(F.array_intersect(x, y))
    groups = link_buckets(keyed, kinds.select(F.col("line").alias("node"), F.col("size").alias("sketch"), F.col("keys").alias("bands")), near, meeting, confirm)
    named = kinds.join(groups, kinds["line"] == groups["node"], "left").select("line", "first", F.coalesce("component", "line").alias("component"))
    kept = named.groupBy("component").agg(F.min("first").alias("kept"))
    keeper = named.join(kept, "component").select("line", "kept")
    return placed.join(keeper, "line").where("place > kept").groupBy("id").agg(F.collect_set("pos").alias("gone"))


def dedupe_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keeps one occurrence of every group of equal or similar lines across all documents.

    ``docs`` needs an integer ``doc_id`` and ``text``. Returns its columns with the
    shortened text, plus lines_before and lines_removed. Lines count as equal in
    their letters and digits, whatever their case and punctuation; lines without
    any stay. Similar lines have an edit similarity of at least ``similarity``: one minus
    the edits between them over the longer one's length. They are found by strings that they share, so
    a few pairs whose edits are spread over the whole line, close to the limit, are
    missed. The occurrence with the smallest
    doc_id, then place, stays. Null text stays null; rows with a null doc_id stay
    as they are; rows that repeat a doc_id lose the same lines.
    """
    gone = repeated_lines(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), similarity)
    joined = docs.alias("d").join(gone.alias("g"), F.col("d.doc_id") == F.col("g.id"), "left")
    lines = F.split(F.col("d.text"), "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("g.gone"))
    shorter = F.when(F.col("g.gone").isNull(), F.col("d.text")).otherwise(F.array_join(F.transform(left, lambda k: F.get(lines, k)), "\n"))
    columns = [shorter.alias(name) if name == "text" else F.col(f"d.`{name}`") for name in docs.columns]
    return joined.select(*columns, F.when(F.col("d.text").isNull(), 0).otherwise(F.size(lines)).alias("lines_before"), F.when(F.col("g.gone").isNull(), 0).otherwise(F.size("g.gone")).alias("lines_removed"))
