"""Allow and block urls by host and path rules, with one sorted sweep over urls and rules."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keymend.operators.materialize import materialize

#: Sorts after every other character.
_LAST = "\U0010ffff"
#: Keys drawn per partition to find limits of equal load; they don't change any result.
SAMPLE_PER_PART = 50


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + F.lit(3))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + F.lit(1)), "^[^?#]*", 0)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host labels, then the path; `?` occurs in neither, so it ends the host."""
    return F.concat(F.array_join(labels, "."), F.lit("?"), path)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through keys in order, keeping a stack of the rules that the current key lies in."""
    part, open_rules = None, []
    for batch in batches:
        found = []
        for at, key, rule, verdict, host, path in zip(*[c.to_pylist() for c in batch.columns]):
            if at != part:
                part, open_rules = at, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, rule, verdict))
            elif open_rules:
                found.append((host, path, *open_rules[-1][1:]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.string()) for x in (zip(*found) if found else [[]] * 4)], names=["host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of `pages`.

    `rules` has the columns rule (`host/path`) and verdict. A rule fits its host and all
    subdomains when the url's path starts with the rule's. The longest fitting rule wins, of
    equally long ones that with the longer host. Without one, rule is null and the verdict is
    `default`. Of the same rule given twice, block wins. Null urls have an empty host and path.

    Each host is looked up with all its parent hosts. With reversed labels a rule is then an
    interval of keys; keys are cut into ranges of equal load and a rule goes to each range
    it reaches into. Only distinct urls are swept, so a repeated url costs no more.
    """
    host, path = host_and_path(F.col(f"`{url_col}`"))
    judged = pages.withColumns({"host": host, "path": path})
    urls = judged.select("host", "path").distinct()
    labels = F.reverse(F.split("host", r"\."))
    levels = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, F.lit(1), n), F.col("path")))
    keys = materialize(urls.select(F.explode(levels).alias("key"), "host", "path"))

    cut = F.instr("rule", "/")
    rule_host = F.when(cut > 0, F.substr("rule", F.lit(1), cut - 1)).otherwise(F.col("rule"))
    rule_path = F.when(cut > 0, F.substr("rule", cut)).otherwise("")
    rule_keys = rules.groupBy("rule").agg(F.max("verdict").alias("verdict")).select(
        _key(F.reverse(F.split(_lower(rule_host), r"\.")), rule_path).alias("key"), "rule", "verdict")

    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = sorted(r[0] for r in keys.select("key").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_PER_PART * parts).collect())
    limits = F.array(*[F.lit(k) for k in sorted(set(drawn[SAMPLE_PER_PART::SAMPLE_PER_PART]))]).cast("array<string>")

    def part(key: Column) -> Column:
        return F.size(F.filter(limits, lambda limit: limit <= key))

    reach = F.sequence(part(F.col("key")), part(F.concat("key", F.lit(_LAST))))
    rows = rule_keys.select(F.explode(reach).alias("part"), "key", "rule", "verdict", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
    none = F.lit(None).cast("string")
    rows = rows.unionByName(keys.select(part(F.col("key")).alias("part"), "key", none.alias("rule"), none.alias("verdict"), "host", "path"))
    fits = (
        rows.repartition(parts, "part").sortWithinPartitions("part", "key", F.col("rule").asc_nulls_last())
        .mapInArrow(_sweep, "host string, path string, rule string, verdict string"))
    best = fits.groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule").alias("n"), F.instr("rule", "/").alias("host_n"), "rule", "verdict")).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        *[judged[f"`{c}`"] for c in judged.columns], F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
