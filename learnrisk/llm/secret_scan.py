"""Secret scans over versioned text with a ledger of what was scanned before.

Every version is addressed by its content. The ledger remembers which content
was scanned by which version of which rule, so a run reads closely only content
that is new or meets a changed rule. Findings are stored by content and joined
back to every path that has it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnrisk.llm.membership import flag_members, key_bitmap
from learnrisk.llm.words import full_text


@dataclass(frozen=True)
class Rule:
    """A pattern; group ``value`` of a match needs ``least`` characters to count."""

    kind: str
    version: int
    pattern: str
    value: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Credentials in assignments, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value=2, least=8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", 1, r"[0-9a-f]{32,}", least=32),
)

_FOUND = "blob string, rule string, start long, end long"
_SCANNED = "blob string, rule string"


def scan_secrets(versions: DataFrame, ledger: str, path_col: str = "path", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan what ``ledger`` has not seen; return (paths, findings).

    ``paths`` has ``path_col, blob`` for every row of ``versions``; ``findings``
    has ``blob, rule, kind, start, end`` for the given rules: leftmost matches
    that don't overlap within a rule, in characters, end exclusive. Join them on
    ``blob``. ``ledger`` is a folder on storage that all executors share; it is
    made by the first run and only ever appended to.

    A null text is an empty text and has no findings. Repeated rows and copies
    are scanned once. A failed run leaves at most findings without their
    "scanned" mark; the next run finds them again, and repeats are dropped.
    """
    spark = versions.sparkSession
    texts = versions.select(F.col(path_col).alias("path"), full_text(text_col).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    paths = texts.select("path", "blob").checkpoint()

    pairs = (paths.groupBy("blob").agg(F.min("path").alias("path"))
             .withColumn("rule", F.explode(F.array(*[F.lit(r.key) for r in rules]))))
    unseen = pairs.join(_read(spark, f"{ledger}/scanned", _SCANNED), ["blob", "rule"], "left_anti").checkpoint()
    todo = key_bitmap(unseen, "path", "rule")

    hits = None
    for rule in rules:
        one = flag_members(texts, todo, ["path", F.lit(rule.key)], "todo")
        one = one.where(F.col("todo") & F.col("text").rlike(rule.pattern))
        one = _matches(one, rule).withColumn("rule", F.lit(rule.key))
        hits = one if hits is None else hits.unionByName(one)
    order = F.expr("sum(skipped + matched) over (partition by path, blob, rule, copy order by at)")
    spans = (hits.withColumn("end", order)
             .where("valued >= least")
             .select("blob", "rule", (F.col("end") - F.col("matched")).alias("start"), "end"))
    spans.distinct().write.mode("append").parquet(f"{ledger}/found")
    unseen.select("blob", "rule").write.mode("append").parquet(f"{ledger}/scanned")

    kinds = F.create_map(*[F.lit(x) for r in rules for x in (r.key, r.kind)])
    findings = (_read(spark, f"{ledger}/found", _FOUND).distinct()
                .withColumn("kind", kinds[F.col("rule")]).where("kind is not null"))
    return paths.withColumnRenamed("path", path_col), findings


def _matches(texts: DataFrame, rule: Rule) -> DataFrame:
    """A row per match: characters skipped since the last one, and the lengths matched."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), F.length).alias("skipped"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("matched"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.value)), F.length).alias("valued"))
    return (texts.select("path", "blob", F.monotonically_increasing_id().alias("copy"), parts.alias("parts"))
            .select("path", "blob", "copy", F.posexplode("parts").alias("at", "part"))
            .select("path", "blob", "copy", "at", F.col("part.skipped").cast("long").alias("skipped"),
                    F.col("part.matched").cast("long").alias("matched"), "part.valued",
                    F.lit(rule.least).alias("least"))
            .where("matched is not null"))


def _read(spark, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
