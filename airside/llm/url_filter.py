"""URL allowlist and blocklist filtering, with blocks propagated over redirects and canonical links.

URLs connected by redirects or canonical links are aliases of the same page. A block on any alias
propagates to its whole connected component, so a blocked site cannot bypass the filter through a
mirror or a link shortener. An explicit allow always overrides an inherited block.
"""

from collections.abc import Iterable
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from airside.distributed.components import connected_components
from airside.distributed.skew import join_many_to_one
from airside.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters used only to track the traffic source.
_TRACKING = r"^(utm_[a-z]+|gclid|fbclid)=|^$"

# Comments and scripts match with an empty capture group, so tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*\shref\s*=\s*["']?([^"'\s]+)"""
)
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def parse_rules(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Parse lines such as ``block example.org/es/`` into ``verdict``, ``host`` and ``path``."""
    rules = []
    for line in filter(str.strip, lines):
        verdict, target = line.split()
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule starts with {ALLOW} or {BLOCK}: {line!r}")
        host, slash, rest = target.partition("/")
        rules.append({"verdict": verdict, "host": host, "path": slash + rest})
    schema = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rules, schema))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    match applies, and allow wins ties. A page with no matching rule is blocked if a rule blocks any
    of its aliases, crawled or not, and is allowed otherwise. Aliases come from the canonical and
    refresh tags in ``html``, from ``redirects`` (``source`` and ``target`` URLs), and from URL
    variants that are equal under ``normalize_url``.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    Null ``html`` has no links, and rules or redirects containing nulls are skipped. Null ids and
    duplicate rows are kept, and other columns are ignored.
    """
    rules = _rules_by_depth(rules)
    evaluated = _with_rule(pages.select("page_id", "url"), rules)
    evaluated = materialize(evaluated.drop("url"), "judged-urls")
    links = alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = materialize(links, "alias-links")

    endpoints = _with_rule(
        links.select(explode(array("source", "target")).alias("url")), rules
    )
    verdicts = evaluated.select("address", "verdict").union(
        endpoints.select("address", "verdict")
    )
    directly_blocked = (
        verdicts.filter(col("verdict") == BLOCK).select("address").distinct()
    )
    blocked = materialize(_with_aliases(directly_blocked, links), "blocked-addresses")
    verdict = coalesce("verdict", "inherited", lit(ALLOW)).alias("verdict")
    inherited = blocked.withColumn("inherited", lit(BLOCK))
    return join_many_to_one(evaluated, inherited, ["address"], "left").select(
        "page_id", "host", "path", "rule", verdict
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` page URL and absolute ``target`` of each canonical or refresh tag."""

    @arrow_udf("string")
    def resolve_urls(bases: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve, bases.to_pylist(), references.to_pylist()), pa.string()
        )

    tag = explode(regexp_extract_all("html", lit(_TAGS), 1)).alias("tag")
    reference = concat(
        *(regexp_extract("tag", pattern, 1) for pattern in (_CANONICAL, _REFRESH))
    )
    return (
        pages.filter(col("url").isNotNull())
        .select(col("url").alias("source"), tag)
        .filter(reference != "")
        .select(
            "source", resolve_urls(make_valid_utf8("source"), reference).alias("target")
        )
    )


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that common variants compare equal, or return null if it has no host.

    Strips the scheme, userinfo, default port, trailing dot or slash, tracking parameters and fragment.
    """
    host = regexp_replace(_host(url), r"^.*@|\.?(:(80|443)?)?$", "")
    path = regexp_replace(_url_part(url, 2), "/$", "")
    query = F.filter(
        split(_url_part(url, 3), "&"), lambda parameter: ~parameter.rlike(_TRACKING)
    )
    return when(host != "", concat(host, path, lit("?"), array_join(query, "&")))


def _url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group_index), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _host(url: Column) -> Column:
    return _ascii_lower(_url_part(url, 1))


def _resolve(base: str, reference: str) -> str | None:
    try:
        return urljoin(base, reference.replace("&amp;", "&"))
    except ValueError:
        return None


def _rules_by_depth(rules: DataFrame) -> dict[int, DataFrame]:
    """Map each host depth (number of labels) to a DataFrame of host ``suffix`` and its ``rules``.

    Rule struct fields are ordered by precedence, so the greatest matching struct takes priority.
    """
    host = _ascii_lower(col("host"))
    name = concat(host, "path")
    rule = struct(
        length(name).alias("length"),
        (col("verdict") == ALLOW).alias("allows"),
        name.alias("name"),
        "path",
    )
    valid_rules = (
        rules.select("verdict", "host", "path").dropna().filter(col("host") != "")
    )
    grouped = valid_rules.groupBy(host.alias("suffix")).agg(
        collect_set(rule).alias("rules")
    )
    grouped = materialize(grouped, "url-rules")
    depth = size(split("suffix", r"\."))
    return {
        n: grouped.filter(depth == n)
        for (n,) in grouped.select(depth).distinct().collect()
    }


def _with_rule(df: DataFrame, rules: dict[int, DataFrame]) -> DataFrame:
    """Add ``host``, ``path``, ``address``, and the best matching ``rule`` with its ``verdict``."""
    url, best_rule = col("url"), col("best")
    null_rule = lit(None).cast(
        "struct<length: int, allows: boolean, name: string, path: string>"
    )
    df = df.withColumns(
        {"host": _host(url), "path": _url_part(url, 2), "best": null_rule}
    )
    for depth, rules_at_depth in rules.items():
        df = df.withColumn("suffix", substring_index("host", ".", -depth))
        matching_rules = F.filter(
            "rules", lambda rule: col("path").startswith(rule["path"])
        )
        df = join_many_to_one(df, rules_at_depth, ["suffix"], "left")
        df = df.withColumn("best", greatest(best_rule, array_max(matching_rules))).drop(
            "rules"
        )
    verdict = when(best_rule["allows"], ALLOW).when(~best_rule["allows"], BLOCK)
    output_columns = {
        "address": normalize_url(url),
        "rule": best_rule["name"],
        "verdict": verdict,
    }
    return df.withColumns(output_columns).drop("best", "suffix")


def _with_aliases(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Expand ``addresses`` to include every address in the same connected components."""
    edges = links.select(
        normalize_url(col("source")).alias("a"), normalize_url(col("target")).alias("b")
    )
    members = connected_components(edges).select(
        col("node").alias("address"), "component"
    )
    members = materialize(members, "aliases")
    matched_components = (
        members.join(addresses, "address", "left_semi").select("component").distinct()
    )
    aliases = join_many_to_one(
        members, matched_components, ["component"], "left_semi"
    ).select("address")
    return addresses.union(aliases).distinct()
