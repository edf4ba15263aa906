"""Find credentials in texts and tell copied examples from live ones by who has them.

Patterns propose candidates. How many owners and repositories hold the same
string is counted over all texts: an example key that everyone copies has many
owners, a live one belongs to a single owner. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseline.llm.components import written
from leaseline.operators.joins import lookup_join
from leaseline.sources.tables import read_folder_table

#: A name that announces a secret, and its value.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE = 12  # characters of the value at least
#: Cloud access keys, of 18 characters or more.
ACCESS = r"AKIA[A-Z0-9]{14,}"
#: Hexadecimal digits, 16 or more.
HEX = r"[0-9a-f]{16,}"
#: Other unbroken strings that mix digits, capitals and small letters.
MIXED = r"[A-Za-z0-9+/_-]{20,}+"
KINDS = ("assign", "access", "hex", "mixed")
LIVE_OWNERS = 1

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _matches(text: Column, pattern: str, kind: int, valid) -> Column:
    """The places of all matches of ``pattern`` for which ``valid`` holds, as spans in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)  # one piece before each match and one after the last
    step = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(m.alias("value"), F.length(b).alias("gap")))

    def add(done: Column, match: Column) -> Column:
        start = done["end"] + match["gap"]
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("end"), F.when(valid(match["value"]), F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    spans = F.aggregate(step, F.struct(F.lit(0).alias("end"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(none)


def candidate_spans(text: Column) -> Column:
    """Strings that look like credentials: (start, kind as a place in ``KINDS``, end, value), by start, then kind.

    Matches of one kind do not overlap; those of different kinds may, except that
    ``mixed`` strings which touch another match are left out.
    """
    always = lambda value: F.lit(True)
    value = lambda match: F.regexp_extract(match, ASSIGNED, 2)
    known = F.concat(
        _matches(text, ASSIGNED, 0, lambda m: F.length(value(m)) >= ASSIGNED_VALUE),
        _matches(text, ACCESS, 1, always),
        _matches(text, HEX, 2, always),
    )
    is_mixed = lambda m: m.rlike("[0-9]") & m.rlike("[A-Z]") & m.rlike("[a-z]")
    apart = lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return F.array_sort(F.concat(known, F.filter(_matches(text, MIXED, 3, is_mixed), apart)))


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id", live_owners: int = LIVE_OWNERS
) -> DataFrame:
    """For every row of ``docs``: the strings in its text that look like credentials.

    Returns ``key`` and ``secrets``, a list of (``kind``, ``start``, ``end``,
    ``owners``, ``repositories``, ``live``) by start, then kind as in ``KINDS``.
    Places are code points, with the end exclusive. ``owners`` and
    ``repositories`` count the distinct values of these columns (null is one
    value) among all rows with the same string; a repository belongs to one
    owner. It is ``live`` if at most ``live_owners`` owners have it. What an
    assignment assigns is compared, not the name before it. A null text is
    empty. Repeated rows each stay; other columns are not carried.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(key).alias("key"),
            F.col(owner).cast("string").alias("owner"),
            F.col(repository).cast("string").alias("repository"),
            candidate_spans(whole).alias("spans"),
        ).withColumn(
            "spans",
            F.transform(
                "spans",
                lambda s: F.struct(
                    s["start"].alias("start"),
                    s["kind"].alias("kind"),
                    s["end"].alias("end"),
                    F.md5(F.when(s["kind"] == 0, F.regexp_extract(s["value"], ASSIGNED, 2)).otherwise(s["value"]).cast("binary")).alias("secret"),
                ),
            ),
        ),
        "secrets",
    )
    spans = found.where(F.size("spans") > 0).select("row", "owner", "repository", F.inline("spans"))
    # Each step counts what the one before made distinct, so a string that everyone has shrinks before it is shuffled.
    held = spans.select("secret", "owner", "repository").distinct().groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    holders = written(held.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")), "holders")
    judged = (
        lookup_join(spans.drop("owner", "repository"), holders, ["secret"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))).alias("judged"))
    )
    names = F.array(*map(F.lit, KINDS))
    return found.select("row", "key").join(judged, "row", "left").select(
        F.col("key").alias(key),
        F.transform(
            F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType)),
            lambda s: F.struct(
                F.get(names, s["kind"]).alias("kind"),
                *(s[c].alias(c) for c in ("start", "end", "owners", "repositories")),
                (s["owners"] <= live_owners).alias("live"),
            ),
        ).alias("secrets"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document: all that a known pattern finds, and other strings that a single source has."""
    found = find_secrets(read_folder_table(spark, tables_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "mixed")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
        listed(F.filter("secrets", lambda s: (s["kind"] != "mixed") | s["live"])).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )
