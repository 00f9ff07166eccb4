"""Secret scanning over every version of a corpus, with an incremental blob ledger.

A text is a blob named by its SHA-256 digest. The ledger remembers, for each
blob and each rule version, the spans that were found. A scan reads only pairs
it has not seen: copies are scanned once, a second run over the same corpus
scans nothing, and a changed rule rescans with that rule alone. Findings are
then joined back to every row that holds the blob. The rows of a blob are dealt
to ``PATH_PARTS`` parts for that, so a text that a third of all rows hold is no
single task.

Spans are code points, end exclusive. Matching uses the JVM's regular
expressions; no row leaves it.

Defined results for odd input: a null text is the empty blob, without
findings; rows repeated in full, or with equal text under other ids, get the
same spans. Extra columns are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import whole
from panelcast.llm.workspace import stored
from panelcast.sources.store import try_read_parquet


@dataclass(frozen=True)
class SecretRule:
    """Leftmost, non-overlapping matches of ``pattern`` whose ``group`` has ``min_chars`` or more."""

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 0

    @property
    def version(self) -> str:
        told = f"{self.name}\0{self.pattern}\0{self.group}\0{self.min_chars}"
        return f"{self.name}-{hashlib.sha256(told.encode()).hexdigest()[:12]}"


ASSIGN = SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", group=2, min_chars=12)
# Repeated character classes are matched without recursion, so no text is too long.
# Greedy runs: a run is long enough exactly when its first possible start is.
ACCESS = SecretRule("access", "AKIA[A-Z0-9]{14,}")
HEX = SecretRule("hex", "[0-9a-f]{16,}")
PRIVATE_KEY = SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----")
RULES = (ASSIGN, ACCESS, HEX, PRIVATE_KEY)

PATH_PARTS = 256

_LEDGER = "blob binary, rule string, spans array<struct<start:int,end:int>>"
_SPANS = "array<struct<start:int,end:int>>"


def spans(text: Column, rule: SecretRule) -> Column:
    """The spans of ``rule`` in ``text``, in order."""
    span = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
    state = lambda at, found: F.struct(at.cast("int").alias("at"), found.cast(_SPANS).alias("found"))
    # Text between matches, match, text between matches, ...: their lengths give the positions.
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("held"))
    found = F.aggregate(
        steps, state(F.lit(0), F.array()),
        lambda s, x: state(s["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0)),
                           F.when(x["held"] >= rule.min_chars, F.concat(s["found"], F.array(
                               span(s["at"] + x["gap"], s["at"] + x["gap"] + x["size"])))).otherwise(s["found"])),
        lambda s: s["found"])
    return F.when(F.rlike(text, F.lit(rule.pattern)), found).otherwise(F.array().cast(_SPANS))


def scan_unseen(docs: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Scan the blobs of ``docs`` that the ledger lacks, add them to it, and return the ledger."""
    spark: SparkSession = docs.sparkSession
    text = whole("text")
    blobs = docs.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    versions = [r.version for r in rules]
    ledger = try_read_parquet(spark, ledger_path)
    if ledger is None:
        todo = blobs.dropDuplicates(["blob"]).withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = (ledger.where(F.col("rule").isin(versions)).groupBy("blob")
                .agg(F.collect_set("rule").alias("seen")))
        todo = (blobs.join(seen.where(F.size("seen") == len(rules)), "blob", "left_anti")
                .dropDuplicates(["blob"]).join(seen, "blob", "left")
                .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))))
    found = F.array(*[F.when(~F.array_contains("seen", r.version),
                             F.struct(F.lit(r.version).alias("rule"), spans(F.col("text"), r).alias("spans")))
                      for r in rules])
    (todo.select("blob", F.inline(F.array_compact(found)))
     .write.mode("append").parquet(ledger_path))
    return spark.read.schema(_LEDGER).parquet(ledger_path)


def find_secrets(docs: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs``: doc_id and findings, an array of (start, kind, name, end).

    ``kind`` is the rule's place in ``rules``; findings are sorted by start,
    then by kind.
    """
    ledger = scan_unseen(docs, ledger_path, rules)
    names = F.create_map(*[x for i, r in enumerate(rules) for x in (
        F.lit(r.version), F.struct(F.lit(i).alias("kind"), F.lit(r.name).alias("name")))])
    rule = F.element_at(names, F.col("rule"))
    by_blob = (ledger.where(F.col("rule").isin([r.version for r in rules]) & (F.size("spans") > 0))
               .dropDuplicates(["blob", "rule"])
               .select("blob", rule.alias("r"), F.explode("spans").alias("s"))
               .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                   "s.start", "r.kind", "r.name", "s.end"))).alias("findings")))
    paths = stored(docs.select("doc_id", F.unhex(F.sha2(whole("text"), 256)).alias("blob"),
                               F.pmod(F.xxhash64("doc_id"), F.lit(PATH_PARTS)).cast("int").alias("part")), "secret_paths")
    by_part = paths.select("blob", "part").distinct().join(by_blob, "blob")
    return (paths.join(by_part, ["blob", "part"], "left")
            .select("doc_id", F.coalesce("findings", F.array().cast(
                "array<struct<start:int,kind:int,name:string,end:int>>")).alias("findings")))
