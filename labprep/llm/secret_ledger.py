"""Secret scans over version histories, each content and rule version scanned once.

Every historical version of every path is addressed by the SHA-256 of its content, its blob. A
ledger lists the rule versions that have scanned each blob and what they found. A scan reads only
blobs with rule versions the ledger lacks; findings are joined back to all paths with that blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.llm.text import free_name


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Patterns whose least length stands in the pattern itself match the same runs as when it is checked afterwards.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}+"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++"),
)
FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def blob_id(text: Column) -> Column:
    """The content address of a text; a null one has that of the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def find(text: Column, rule: Rule, rank: int) -> Column:
    """Places of a rule's matches, in code points with the end exclusive.

    Spark yields the matches and the texts between them, but no places; these are sums of lengths.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
                         F.split(text, rule.pattern, -1).alias("gap"))
    none = F.array().cast(FINDINGS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.when(F.length(part["value"]) >= rule.least, F.array(found)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["found"], kept).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, add, lambda s: s["found"])).otherwise(none)


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
             text_col: str = "text") -> DataFrame:
    """New ledger rows: ``blob``, the ``rules`` that now scanned it, and their ``findings``.

    Blobs that all rules have scanned are skipped; so are the known rules of the others. Append
    the result to the ledger. Without rows in ``versions`` there are none here.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(blob_id(text).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    known = F.array().cast("array<string>")
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))  # a few rule names
        blobs, known = blobs.join(seen, "blob", "left"), F.coalesce(F.col("known"), known)
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = blobs.withColumn("rules", F.array_except(keys, known)).where(F.size("rules") > 0)
    found = [F.when(F.array_contains("rules", r.key), find(F.col("text"), r, i)).otherwise(F.array().cast(FINDINGS))
             for i, r in enumerate(rules)]
    return blobs.select("blob", "rules", F.array_sort(F.concat(*found)).alias("findings"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per version with all findings of its blob, in order of place and then of rule.

    Only findings of ``rules`` in their given versions count; the ledger may hold those of earlier ones.
    Repeated versions and ids stay, null ids too; a null text has no findings.
    """
    scanned = F.array_intersect("rules", F.array(*[F.lit(r.key) for r in rules]))
    kinds = F.transform(scanned, lambda key: F.substring_index(key, "@", 1))
    current = F.filter("findings", lambda x: F.array_contains(kinds, x["kind"]))
    per_blob = ledger.withColumn("findings", current).where(F.size("findings") > 0).groupBy("blob").agg(
        F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings"))  # one entry per scan of the blob
    blob = free_name(versions, "blob")
    paths = versions.select(F.col(id_col), blob_id(F.col(text_col)).alias(blob))
    joined = paths.join(per_blob.withColumnRenamed("blob", blob), blob, "left")
    return joined.select(id_col, F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.concat_ws(",", F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
