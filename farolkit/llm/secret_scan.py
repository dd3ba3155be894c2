"""Secrets in documents, found once per distinct text and kept in a ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..storage import path_exists


@dataclass(frozen=True)
class SecretRule:
    """One kind of secret.  ``version`` must rise whenever the pattern or length changes.

    ``pattern``: leftmost matches that don't overlap count if group ``group`` has at least
    ``least`` characters.  A pattern may not match the empty string.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


_KEY_NAME = "(?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?"
#: Line breaks may be written out, as in JSON files.
_KEY_TEXT = r"[A-Za-z0-9+/=\s\\]*+"
#: Encrypted keys and PGP blocks begin with headers; the key text before them takes their first word.
_KEY_HEADERS = rf"(?:(?:(?<=Proc)-Type|(?<=DEK)-Info|(?<=Version)|(?<=Comment)|(?<=Hash)|(?<=Charset)):[^\r\n\\]*+{_KEY_TEXT}){{0,9}}"

#: In the order in which findings with the same start are listed.
SECRET_RULES = (
    SecretRule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}"),
    SecretRule("private_key", 2, f"-----BEGIN {_KEY_NAME}-----{_KEY_TEXT}{_KEY_HEADERS}(?:-----END {_KEY_NAME}-----)?"),
    SecretRule("code_host_token", 1, r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})"),
    SecretRule("chat_token", 1, r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", 1, r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

_LEDGER = "blob_id string, found array<struct<rule:string,gaps:array<int>,sizes:array<int>,counted:array<boolean>>>"


def _versions(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("path"), text.alias("text")).withColumn("blob_id", F.sha2("text", 256))


def _read_ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    return spark.read.schema(_LEDGER).parquet(folder) if path_exists(spark, folder) else None


def _matches(rule: SecretRule) -> Column:
    """The matches of a rule: the gap before each one, its length and whether it counts."""
    found = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    values = found if rule.group == 0 else F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
    some = F.regexp_like("text", F.lit(rule.pattern))
    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    none = F.array().cast("array<int>")
    return F.struct(
        F.lit(rule.key).alias("rule"), F.when(some, gaps).otherwise(none).alias("gaps"), F.when(some, F.transform(found, F.length)).otherwise(none).alias("sizes"),
        F.when(some, F.transform(values, lambda v: F.length(v) >= rule.least)).otherwise(F.array().cast("array<boolean>")).alias("counted"))


def scan_new_versions(docs: DataFrame, ledger_folder: str, id_column: str = "doc_id", text_column: str = "text",
                      rules: tuple[SecretRule, ...] = SECRET_RULES) -> None:
    """Scan what the ledger lacks and append it.

    Texts are addressed by their SHA-256, so each distinct text is scanned once however
    many documents, paths or historical versions hold it, and only with those rules whose
    present version hasn't seen it.  A scan that fails leaves the ledger as it was.
    """
    spark = docs.sparkSession
    blobs = _versions(docs, id_column, text_column).groupBy("blob_id").agg(F.first("text").alias("text"))
    ledger = _read_ledger(spark, ledger_folder)
    if ledger is None:
        found = F.array(*map(_matches, rules))
    else:
        wanted = F.array(*[F.lit(rule.key) for rule in rules])
        seen = ledger.select("blob_id", F.explode("found.rule").alias("rule")).where(F.col("rule").isin([r.key for r in rules]))
        blobs = blobs.join(seen.groupBy("blob_id").agg(F.collect_set("rule").alias("seen")), "blob_id", "left") \
            .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))).where(F.size(F.array_except(wanted, "seen")) > 0)
        found = F.array_compact(F.array(*[F.when(~F.array_contains("seen", rule.key), _matches(rule)) for rule in rules]))
    blobs.select("blob_id", found.alias("found")).write.mode("append").parquet(ledger_folder)


def ledger_findings(spark: SparkSession, ledger_folder: str, rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """One row per distinct text with secrets: ``blob_id`` and ``spans``.

    Spans are (start, rank, kind, end, covered): code points from 0, end exclusive, by start and
    then in the order of the rules.  ``covered`` is the largest end of the spans before.
    """
    ledger = _read_ledger(spark, ledger_folder)
    rank = F.array_position(F.array(*[F.lit(rule.key) for rule in rules]), F.col("found.rule"))
    hits = ledger.select("blob_id", F.explode(F.expr("filter(found, f -> size(f.sizes) > 0)")).alias("found")).withColumn("rank", rank).where("rank > 0")
    hits = hits.dropDuplicates(["blob_id", "rank"])
    hits = hits.select("blob_id", "rank", F.posexplode(F.arrays_zip("found.gaps", "found.sizes", "found.counted")).alias("number", "hit"))
    before = Window.partitionBy("blob_id", "rank").orderBy("number")
    end = F.sum(F.col("hit.gaps") + F.coalesce("hit.sizes", F.lit(0))).over(before)
    spans = hits.withColumn("end", end).where("hit.counted").withColumn("start", F.col("end") - F.col("hit.sizes"))
    earlier = Window.partitionBy("blob_id").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    kind = F.element_at(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("rank").cast("int"))
    return spans.groupBy("blob_id").agg(F.sort_array(F.collect_list(F.struct("start", "rank", kind.alias("kind"), "end", "covered"))).alias("spans"))


def find_secrets(docs: DataFrame, ledger_folder: str, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """One row per document: its id and ``spans``, empty if it has no secret.

    Brings the ledger up to date and joins its findings back to every document, whether
    its text is new or not.  Null texts count as empty; null and repeated ids are kept as
    they are.  Other columns are ignored.
    """
    scan_new_versions(docs, ledger_folder, id_column, text_column, rules)
    findings = ledger_findings(docs.sparkSession, ledger_folder, rules)
    paths = _versions(docs, id_column, text_column).select(F.col("path").alias(id_column), "blob_id")
    return paths.join(findings, "blob_id", "left").select(id_column, F.coalesce("spans", F.array().cast(findings.schema["spans"].dataType)).alias("spans"))


def redact_secrets(docs: DataFrame, ledger_folder: str, text_column: str = "text", marker: str = "[secret]",
                   rules: tuple[SecretRule, ...] = SECRET_RULES) -> DataFrame:
    """The documents with each secret replaced by ``marker``; overlapping secrets become one.

    All columns are kept, and texts without secrets, nulls too, are unchanged.
    """
    scan_new_versions(docs, ledger_folder, docs.columns[0], text_column, rules)
    findings = ledger_findings(docs.sparkSession, ledger_folder, rules).select(F.col("blob_id").alias("_blob_id"), F.col("spans").alias("_spans"))
    joined = docs.withColumn("_blob_id", F.sha2(F.coalesce(text_column, F.lit("")), 256)).join(findings, "_blob_id", "left")
    text = F.col(text_column)
    apart = F.filter("_spans", lambda s: (s["start"] >= s["covered"]))
    kept = F.transform(apart, lambda s: F.substring(text, s["covered"] + 1, s["start"] - s["covered"]))
    last = F.array_max(F.transform("_spans", lambda s: s["end"]))
    rest = F.substring(text, last + 1, F.length(text))
    return joined.withColumn(text_column, F.when(F.col("_spans").isNull(), text).otherwise(F.array_join(F.concat(kept, F.array(rest)), marker))) \
        .drop("_blob_id", "_spans")
