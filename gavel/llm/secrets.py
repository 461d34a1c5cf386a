"""Secret scans over an incremental ledger of content-addressed texts.

Every version of every path is addressed by the SHA-256 of its content.  The
ledger, a Parquet table, holds the findings for each pair of blob and rule
version.  A scan reads only the pairs the ledger lacks, one path per blob, adds
them, and joins findings back to all paths with that content; the paths of the
commonest contents are dealt to several tasks.  A new rule version therefore
rescans every blob for that rule alone, and an unchanged corpus costs no scan
at all.

Everything here is a built-in DataFrame function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.skew import join_split


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"
LEDGER = f"blob string, rule string, spans {SPANS}"


def spans(text: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule's matches in code points, the end exclusive.

    A match starts where the texts between and in the matches before it end.
    """
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(F.split(text, rule.pattern, -1), hits, lambda gap, hit: F.length(gap) + F.length(hit))
    ends = F.aggregate(steps, F.array(F.lit(0)), lambda a, s: F.when(s.isNull(), a).otherwise(
        F.concat(a, F.array(F.element_at(a, -1) + s))))
    found = F.zip_with(F.zip_with(hits, F.slice(ends, F.lit(2), F.greatest(F.size(ends) - 1, F.lit(0))),
                                  lambda hit, end: F.struct((end - F.length(hit)).alias("start"), end.alias("end"))),
                       F.regexp_extract_all(text, pattern, F.lit(rule.group)),
                       lambda at, value: F.struct(at["start"].alias("start"), F.lit(place).alias("place"),
                                                  F.lit(rule.kind).alias("kind"), at["end"].alias("end"),
                                                  F.length(value).alias("size")))
    kept = F.transform(F.filter(found, lambda s: s["size"] >= rule.least),
                       lambda s: F.struct(s["start"], s["place"], s["kind"], s["end"]))
    return F.when(text.rlike(rule.pattern), kept.cast(SPANS)).otherwise(F.array().cast(SPANS))


def _ledger(rows: DataFrame, folder: str) -> DataFrame:
    """The ledger so far; a folder without one counts as empty."""
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.read.schema(LEDGER).parquet(folder)
    return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger_folder: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, spans) of every row of ``versions`` (path, text); updates the ledger.

    ``spans`` is sorted by start, then by the order of ``rules``.  A null text
    counts as empty.  Rows with equal paths are versions of it, each reported.
    """
    versions = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    addressed = versions.select("path", F.sha2("text", 256).alias("blob")).checkpoint()
    names = [r.name for r in rules]
    seen = _ledger(versions, ledger_folder).where(F.col("rule").isin(names))
    known = seen.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    # One path stands for all that have the same content.
    unseen = addressed.groupBy("blob").agg(F.min("path").alias("path")).join(known, "blob", "left") \
        .select("path", "blob", F.array_except(F.array(*map(F.lit, names)),
                                               F.coalesce("known", F.array().cast("array<string>"))).alias("due")) \
        .where(F.size("due") > 0)
    scanned = versions.join(unseen, "path").where(F.sha2("text", 256) == F.col("blob"))
    results = F.array(*[F.struct(F.lit(r.name).alias("rule"),
                                 F.when(F.array_contains("due", r.name), spans(F.col("text"), r, i)).alias("spans"))
                        for i, r in enumerate(rules)])
    scanned.select("blob", F.explode(results).alias("r")).select("blob", "r.rule", "r.spans") \
        .where(F.col("spans").isNotNull()).write.mode("append").parquet(ledger_folder)
    found = _ledger(versions, ledger_folder).where(F.col("rule").isin(names) & (F.size("spans") > 0)) \
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    return join_split(addressed, found, "blob", "left") \
        .select("path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
