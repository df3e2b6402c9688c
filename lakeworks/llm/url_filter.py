"""Block and allow decisions for web pages, carried over to aliases.

Rules name a host and the start of a path. A page without a rule of its own
may still be the same page as one that has: the address may differ in scheme,
in ``www.``, in a tracking query, or the page may redirect to it or name it as
its canonical address. Such addresses are joined to components, and a block on
one of them holds for all. An allow rule comes first: it keeps its own page,
and a component that has one isn't blocked for its other members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.components import connected_components
from lakeworks.session import scratch_dir
from lakeworks.sources.tables import read_table

# Rules in force: verdict, host, start of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null.

    A rule fits its host and all subdomains, if the path starts with its own.
    Of equally long rules, allow comes before block, then the first in order of text.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] != "block", r[1:]), reverse=False):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address_key(url: Column) -> Column:
    """One name for the addresses of one page: no scheme, ``www.``, fragment, tracking query, ``.html`` or last slash."""
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)")))
    return F.when(
        host_of(url) != "",
        F.concat(
            F.regexp_replace(host_of(url), r"^www\.", ""),
            F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/*$", ""),
            F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""),
        ),
    )


def resolved(link: Column, url: Column) -> Column:
    """The full address that ``link`` means on the page at ``url``."""
    origin, path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*", 0), path_of(url)
    full = (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(url, "^(?s:.*?):(?=//)", 0), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path, link))
        .when(link.startswith("#"), url)
        .otherwise(F.concat(origin, F.regexp_replace(path, "[^/]*$", ""), F.when(path == "", "/").otherwise(""), link))
    )
    # Steps like ./ and ../ are taken; a path that ends in one names a folder.
    steps = F.split(F.regexp_replace(path_of(full), r"(/\.\.?)$", "$1/"), "/")
    taken = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.when(
        path_of(full).rlike(r"/\.\.?(/|$)"),
        F.concat(F.regexp_extract(full, r"^(?s:.*?)://[^/?#]*", 0), F.array_join(taken, "/"), F.regexp_extract(full, r"[?#](?s:.*)$", 0)),
    ).otherwise(full)


def linked_addresses(html: Column) -> Column:
    """Links, absolute or relative, that a page names as its canonical address or redirects to."""
    patterns = (
        r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
        r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
    )
    targets = F.array(*[F.regexp_extract(html, p, 1) for p in patterns])
    return F.transform(F.filter(targets, lambda t: t != ""), lambda t: F.regexp_replace(t, "&amp;", "&"))


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Host, path, rule and verdict of each row of ``pages`` (page_id, url, html).

    Without a rule, a page is blocked if an address of its component is blocked
    and none is allowed. Null addresses and those without ``://`` have an empty
    host and path, no aliases, and are allowed. Rows that repeat give rows that
    repeat.
    """
    rows = pages.select("page_id", "url", "html")
    judged = rows.select(
        "page_id", host_of(rows["url"]).alias("host"), path_of(rows["url"]).alias("path"), address_key(rows["url"]).alias("address")
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    # Links are few beside the pages they are found in, so they are kept instead of searched twice.
    kept = scratch_dir(pages.sparkSession, "page-links")
    found = rows.where((host_of(rows["url"]) != "") & rows["html"].isNotNull()).select("url", F.explode(linked_addresses(rows["html"])).alias("link"))
    found.select(address_key(F.col("url")).alias("a"), resolved(F.col("link"), F.col("url")).alias("target")).write.parquet(kept)
    links = pages.sparkSession.read.parquet(kept).withColumn("b", address_key(F.col("target"))).dropna()
    joined = connected_components(links.select("a", "b"))
    # A link's target counts with its own rules, even if it isn't among the pages. No path is the same as /.
    target_path = F.when(path_of(F.col("target")) == "", "/").otherwise(path_of(F.col("target")))
    targets = links.select(F.col("b").alias("address"), matching_rule(host_of(F.col("target")), target_path, rules)["verdict"].alias("verdict"))
    placed = (
        judged.where("found is not null and address is not null")
        .select("address", F.col("found.verdict").alias("verdict"))
        .unionByName(targets.dropna())
    )
    own = placed.groupBy("address").agg(_decision().alias("verdict"))
    of_component = (
        own.join(joined, F.col("address") == F.col("node"), "left")
        .select(F.coalesce("component", "address").alias("component"), "verdict")
        .groupBy("component")
        .agg(_decision().alias("inherited"))
    )
    # One row for each address that inherits something.
    by_address = (
        of_component.join(joined, "component", "left").select(F.coalesce("node", "component").alias("address"), "inherited").distinct()
    )
    return judged.join(by_address, "address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"),
    )


def _decision() -> Column:
    """Verdict of a group: allow if any member is allowed, else block."""
    return F.when(F.max((F.col("verdict") == "allow").cast("int")) == 1, "allow").otherwise("block")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages by the rules in force (page_id, host, path, rule, verdict)."""
    return judge_pages(read_table(spark, folder, "pages"))
