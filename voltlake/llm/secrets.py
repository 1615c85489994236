"""Secrets in text, with corpus-wide ownership: widely copied examples apart from values that one owner has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, least length of the secret. For assign, the secret is group 2; short matches are dropped after matching.
KINDS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
    ("token", r"[A-Za-z0-9+/_-]{20,}", 20),
]
BASE = [name for name, _, _ in KINDS[:3]]
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"


def find_candidates(docs: DataFrame) -> DataFrame:
    """(id, row, owner, repo, rank, kind, start, stop, secret): every match, in code points, end exclusive.

    Matches of a kind are leftmost and don't overlap. Splitting a text at its
    matches gives the gaps between them; running sums of gaps and matches give places. Equal rows are summed apart.
    """
    kinds = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            F.arrays_zip(F.transform(F.split("text", pattern, -1), F.length).alias("gap"), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("match")).alias("cuts"),
        )
        for rank, (kind, pattern, _) in enumerate(KINDS)
    ]
    by_kind = docs.where("text IS NOT NULL").withColumn("copy", F.monotonically_increasing_id()).select("copy", "id", "row", "owner", "repo", F.explode(F.array(*kinds)).alias("k"))
    cuts = by_kind.where(F.size("k.cuts") > 1).select("copy", "id", "row", "owner", "repo", "k.rank", "k.kind", F.posexplode("k.cuts").alias("n", "cut")).where("cut.match IS NOT NULL")
    so_far = Window.partitionBy("copy", "rank").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    placed = cuts.withColumn("stop", F.sum(F.col("cut.gap") + F.length("cut.match")).over(so_far))
    secret = F.when(F.col("kind") == "assign", F.regexp_extract("cut.match", KINDS[0][1], 2)).otherwise(F.col("cut.match"))
    least = F.element_at(F.array(*[F.lit(size) for _, _, size in KINDS]), F.col("rank") + 1)
    found = placed.select("id", "row", "owner", "repo", "rank", "kind", (F.col("stop") - F.length("cut.match")).alias("start"), "stop", secret.alias("secret"))
    return found.where((F.length("secret") >= least) & ((F.col("kind") != "token") | F.col("secret").rlike(MIXED)))


def scan_secrets(docs: DataFrame, owner: str, repo: str, most_owners: int = 1, most_repos: int = 3) -> DataFrame:
    """Secrets per document: doc_id and findings, an array of (start, rank, stop, kind, owners, repos, live) in text order.

    ``docs`` needs ``doc_id``, ``text`` and the named columns for the owner and the
    repository of a text; null owners count as one owner. A secret is live-looking if at most
    ``most_owners`` owners and ``most_repos`` repositories have it; others are
    examples that get copied. Assignments, access keys and long hex runs are always
    reported; other mixed tokens only if live-looking and apart from those.
    Documents without findings, or with null or empty text, have an empty array.
    Rows that repeat a doc_id, or have none, each have the findings of their own text.
    """
    row = F.xxhash64("text")
    texts = docs.select(F.col("doc_id").alias("id"), row.alias("row"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.coalesce(F.col(repo).cast("string"), F.lit("")).alias("repo"), "text")
    found = find_candidates(texts).select("id", "row", "owner", "repo", "rank", "kind", "start", "stop", F.sha2("secret", 256).alias("secret")).distinct().checkpoint()
    owned = found.groupBy("secret").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repo").alias("repos"))
    judged = found.join(owned, "secret").withColumn("live", (F.col("owners") <= most_owners) & (F.col("repos") <= most_repos))
    place = Window.partitionBy("id", "row").orderBy("start", "stop")
    base = F.col("kind").isin(BASE)
    before = F.max(F.when(base, F.col("stop"))).over(place.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(base, F.col("start"))).over(place.rowsBetween(0, Window.unboundedFollowing))
    apart = judged.withColumn("before", F.coalesce(before, F.lit(0))).withColumn("after", F.coalesce(after, F.col("stop")))
    kept = apart.where(base | (F.col("live") & (F.col("before") <= F.col("start")) & (F.col("after") >= F.col("stop"))))
    item = F.struct("start", "rank", "stop", "kind", "owners", "repos", "live")
    per_doc = kept.groupBy("id", "row").agg(F.array_sort(F.collect_set(item)).alias("found"))
    ids = docs.select("doc_id", row.alias("text_row"))
    kind = "array<struct<start:bigint,rank:int,stop:bigint,kind:string,owners:bigint,repos:bigint,live:boolean>>"
    return ids.join(per_doc, ids["doc_id"].eqNullSafe(per_doc["id"]) & (ids["text_row"] == per_doc["row"]), "left").select("doc_id", F.coalesce(F.col("found").cast(kind), F.array().cast(kind)).alias("findings"))
