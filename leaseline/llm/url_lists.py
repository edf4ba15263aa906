"""Judge web captures by the URL lists in force when they were fetched.

A list names a host, with all its subdomains, or a part of its pages, from one
instant to another. These periods are cut at fixed borders in time, so that a
capture meets only the few that matter around its fetch, and the captures of a
busy host spread over many keys. An as-of join then finds the periods that hold
at the fetch time for the capture's host, its parent domains and its folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaseline.llm.components import written
from leaseline.operators.joins import lookup_join
from leaseline.sources.tables import read_folder_table

SLICE_SECONDS = 7 * 86_400

_ADDRESS = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*([^?#]*)"

# One row for each fetch: its host, whether a list named it, and those lists.
JUDGED_FETCHES_SQL = r"""
WITH fetches AS (
    SELECT row_number() OVER () AS row, fetch_id, fetched_at,
        rtrim(lower(regexp_extract(url, '://(?:[^/?#]*@)?([^/?#:]*)', 1)), '.') AS host,
        url_decode(regexp_extract(url, '://[^/?#]*([^?#]*)', 1)) AS path
    FROM fetched_pages
), entries AS (
    SELECT list_name, listed_from, listed_until, lower(split_part(entry, '/', 1)) AS host,
        url_decode(substr(entry, length(split_part(entry, '/', 1)) + 1)) AS path
    FROM url_list_entries
)
SELECT fetch_id, nullif(any_value(f.host), '') AS host, fetched_at, count(list_name) > 0 AS blocked,
    coalesce(string_agg(DISTINCT list_name, ',' ORDER BY list_name), '') AS lists
FROM fetches f LEFT JOIN entries e
    ON fetched_at >= listed_from AND (listed_until IS NULL OR fetched_at < listed_until)
    AND (f.host = e.host OR (ends_with(f.host, '.' || e.host) AND NOT regexp_full_match(f.host, '[0-9.]+')))
    AND starts_with(CASE f.path WHEN '' THEN '/' ELSE f.path END, e.path)
GROUP BY row, fetch_id, fetched_at
"""


def _host(name: Column) -> Column:
    return F.nullif(F.regexp_replace(F.lower(name), r"\.$", ""), F.lit(""))


def _path(path: Column) -> Column:
    return F.coalesce(F.try_url_decode(path), path)


def _slice(instant: Column) -> Column:
    return F.floor(F.unix_seconds(instant) / SLICE_SECONDS)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def listed_periods(entries: DataFrame, first: Column, last: Column) -> DataFrame:
    """When each list names what, for fetches from ``first`` to ``last``.

    Returns ``site`` (host and folder), ``path`` (the start of the paths meant),
    ``slice`` (of time), ``list_name``, ``entry``, ``since`` (included) and
    ``until`` (not). Periods of one list and address do not overlap within a slice.
    """
    named = entries.select(
        "list_name",
        _host(F.trim(F.substring_index("entry", "/", 1))).alias("host"),
        _path(F.regexp_replace("entry", r"^[^/]*", "")).alias("path"),
        F.greatest("listed_from", first).alias("since"),
        F.coalesce("listed_until", last + F.expr("INTERVAL 1 SECOND")).alias("until"),
    )
    there = (F.col("since") < F.col("until")) & (F.col("since") <= last) & F.col("host").isNotNull() & F.col("list_name").isNotNull()
    slices = F.sequence(_slice(F.col("since")), _slice(F.least("until", last)))
    address = ["list_name", "host", "path", "slice"]
    starts = named.where(there).withColumn("slice", F.explode(slices)).groupBy(*address, "since").agg(F.max("until").alias("until"))
    in_time = Window.partitionBy(*address).orderBy("since")
    ended = F.max("until").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    fresh = starts.withColumn("fresh", (ended.isNull() | (ended < F.col("since"))).cast("long"))
    periods = fresh.withColumn("period", F.sum("fresh").over(in_time)).groupBy(*address, "period").agg(F.min("since").alias("since"), F.max("until").alias("until"))
    folder = F.regexp_replace("path", r"[^/]*$", "")
    return periods.select(F.concat("host", folder).alias("site"), "path", "slice", "list_name", F.concat("host", "path").alias("entry"), "since", "until")


def _sites(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every name under which a list can hold a page: its host and parent domains, alone and with each folder."""
    parts = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    domains = F.when(host.rlike(r"^[0-9.]+$"), F.array(host)).otherwise(domains)  # a bare IP address has no parents
    steps = F.split(path, "/", folders + 1)
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.when(n == 1, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n - 1), "/"), F.lit("/"))))
    return F.flatten(F.transform(domains, lambda d: F.transform(above, lambda a: F.concat(d, a))))


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "fetch_id", url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Which lists named each capture when it was fetched.

    ``entries`` has ``list_name``, ``entry`` (a host name, or one and the start of a
    path), ``listed_from`` and ``listed_until`` (null: still listed). A host name
    stands for its subdomains too, with or without a path. Hosts are compared in
    lower case without user, port and final dot, paths with percent-encoding undone.

    Returns ``key``, ``host``, ``fetched_at``, ``blocked``, and the sorted ``lists``
    and ``entries`` that hold. Repeated captures stay. Captures without a host or
    time, and entries without a list, name or beginning, match nothing. Other columns are not carried.
    """
    rows = captures.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(fetched).alias("fetched_at"))
    span = rows.agg(F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
    first, last = (F.timestamp_micros(F.lit(t).cast("long")) for t in span)
    periods = written(listed_periods(entries.dropna(subset=["listed_from", "entry"]), first, last), "periods")
    host = _host(F.regexp_extract("url", _ADDRESS, 1))
    longest = periods.agg(F.max(F.size(F.split("site", r"\."))), F.max(_slashes(F.col("site")))).first()

    path = F.regexp_extract("url", _ADDRESS, 2)
    pages = rows.select("url", "fetched_at", host.alias("host"), F.when(path == "", "/").otherwise(_path(path)).alias("page"), _slice(F.col("fetched_at")).alias("slice"))
    asked = pages.dropna().withColumn("site", F.explode(_sites(F.col("host"), F.col("page"), longest[0] or 1, longest[1] or 0))).drop("host")
    holds = (F.col("fetched_at") >= F.col("since")) & (F.col("fetched_at") < F.col("until")) & F.col("page").startswith(F.col("path"))
    named = lookup_join(asked, periods, ["site", "slice"], "inner").where(holds)
    found = written(named.groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"), F.sort_array(F.collect_set("entry")).alias("entries")), "judged")
    none = F.array().cast("array<string>")
    return lookup_join(rows, found, ["url", "fetched_at"]).select(
        F.col("key").alias(key), host.alias("host"), "fetched_at", F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", none).alias("lists"), F.coalesce("entries", none).alias("entries")
    )


def judged_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched page with the lists that named it at that time."""
    judged = judge_captures(read_folder_table(spark, tables_dir, "fetched_pages"), read_folder_table(spark, tables_dir, "url_list_entries"))
    return judged.withColumn("lists", F.array_join("lists", ",")).withColumn("entries", F.array_join("entries", ","))
