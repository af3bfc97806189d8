"""Apply URL allow and block rules to pages, and propagate blocks to their aliases.

A blocked page is often available at other addresses, which redirects and canonical links reveal. These links group
addresses into connected components, and a block applies to its whole component unless a rule explicitly allows part
of it. Only built-in expressions and joins are used; the HTML is read once and never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from marginlens.operators.components import connected_components
from marginlens.operators.joins import look_up
from marginlens.operators.staging import stage

ALLOW, BLOCK = "allow", "block"

# Query parameters that only identify the traffic source.
TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|fbclid|gclid|msclkid)=[^&]*&?"
# Comments and elements whose contents are ignored when extracting links.
HIDDEN_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1|\z)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a table of ``verdict``, ``host`` and ``path`` from a short rule list. Read long lists from files instead."""
    rule_array = array(
        *[struct(*(lit(field).cast("string") for field in rule)) for rule in rules]
    )
    return spark.range(1).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for every row of ``pages``.

    A rule (see :func:`create_rule_table`) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest match wins; ties go to allow. An unmatched page is allowed unless its alias component has a blocked
    address, reported in ``blocked_alias``, and no explicitly allowed one. Components are built from canonical links
    and refresh tags in ``html``, the ``url`` and ``location`` of ``redirects``, and an implicit redirect that strips
    ``www.`` and tracking parameters. They ignore schemes and fragments, and include addresses not in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Null HTML has no links. A rule
    without a host or a known verdict is ignored, and a null rule path matches any path. Every row gets a verdict
    regardless of its id, including duplicates. Empty input returns no rows, and other columns are ignored.
    """
    rules = _normalize_rules(rules)
    page_columns = [
        monotonically_increasing_id().alias("row"),
        "page_id",
        *_parse_url(col("url")),
    ]
    parsed_pages = stage(
        pages.select(
            *page_columns,
            _extract_alias_links(col("html").cast("string")).alias("references"),
        )
    )
    links = parsed_pages.select(
        "host", "path", "query", explode("references").alias("reference")
    )
    if redirects is not None:
        links = links.unionByName(
            redirects.select(
                *_parse_url(col("url")), trim("location").alias("reference")
            )
        )

    with_rules = _with_matching_rule(
        parsed_pages.select(
            "row", "page_id", "host", "path", _build_address().alias("address")
        ),
        rules,
    )
    with_aliases = look_up(
        with_rules,
        _find_blocked_aliases(_build_alias_edges(parsed_pages, links), rules),
        ["address"],
        "left",
    )
    blocked_alias = when(isnull("rule"), col("blocked_alias"))
    verdict = coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK))
    return with_aliases.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _build_alias_edges(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return edges between addresses ``a`` and ``b`` that refer to the same page."""
    resolved = links.filter("host <> ''").select(
        _build_address().alias("a"), _resolve_url(col("reference")).alias("target")
    )
    targets = resolved.select("a", *_parse_url(col("target"))).withColumn(
        "path", _remove_dot_segments(col("path"))
    )
    explicit_edges = targets.filter("host <> ''").select(
        "a", _build_address().alias("b")
    )

    addresses = explicit_edges.select(explode(array("a", "b")).alias("a")).union(
        pages.filter("host <> ''").select(_build_address())
    )
    normalized_address = regexp_replace(
        regexp_replace("a", TRACKING_PARAMETER, ""), r"^www\.|[?&]\z", ""
    )
    return explicit_edges.union(addresses.select("a", normalized_address))


def _find_blocked_aliases(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` in a component with a block and no allow, with the component's minimum blocked address."""
    components = connected_components(edges)
    members = components.select(
        explode(array("node", "root")).alias("address"), "root"
    ).distinct()

    with_rules = _with_matching_rule(
        members.select("*", *_parse_url(concat(lit("://"), "address"))), rules
    )
    component_verdicts = with_rules.groupBy("root").agg(
        F.min(when(col("verdict") == BLOCK, col("address"))).alias("blocked_alias"),
        count_if(col("verdict") == ALLOW).alias("allowed"),
    )
    blocked_components = stage(
        component_verdicts.filter("blocked_alias IS NOT NULL AND allowed = 0").drop(
            "allowed"
        )
    )
    return stage(look_up(members, blocked_components, ["root"]).drop("root"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    return rules.select(
        "verdict",
        _ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` by joining on host suffixes. Input rows must be distinct."""
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array(
        *[
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        ]
    )
    candidates = look_up(
        urls.withColumn("domain", explode(array_distinct(domains))),
        rules,
        ["domain"],
        "left",
    )
    rule = concat("domain", "prefix")
    sort_key = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_match = F.max(when(col("path").startswith(col("prefix")), sort_key))
    return candidates.groupBy(*urls.columns).agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def _parse_url(url: Column) -> list[Column]:
    """Extract ``host``, ``path`` and ``query`` from the text after the first ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)([^#]*)"
    host, path, query = (
        regexp_extract(coalesce(url.cast("string"), lit("")), pattern, group)
        for group in (1, 2, 3)
    )
    return [_ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _build_address() -> Column:
    return concat("host", when(col("path") == "", "/").otherwise(col("path")), "query")


def _extract_alias_links(html: Column) -> Column:
    """Extract the URL references from a page's canonical links and meta refresh tags."""

    def get_attribute(tag: Column, name: str) -> Column:
        return _strip_quotes(
            regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1)
        )

    def extract_reference(tag: Column) -> Column:
        refresh_url = regexp_extract(
            get_attribute(tag, "content"), r"(?is)^[\d.]+\s*[;,]\s*(?:url\s*=)?(.*)", 1
        )
        reference = when(
            get_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
            get_attribute(tag, "href"),
        )
        reference = reference.when(
            lower(get_attribute(tag, "http-equiv")) == "refresh",
            _strip_quotes(refresh_url),
        )
        return replace(reference, lit("&amp;"), lit("&"))

    tags = regexp_extract_all(
        regexp_replace(html, HIDDEN_MARKUP, " "), lit(r"(?i)<(?:link|meta)\s[^<>]*>"), 0
    )
    return array_compact(transform(tags, extract_reference))


def _strip_quotes(value: Column) -> Column:
    return btrim(value, lit("\"'" + string.whitespace))


def _resolve_url(reference: Column) -> Column:
    """Resolve a reference against the row's host and path. Return null if it does not point to another web page."""
    origin = concat(lit("://"), "host")
    base_path = left("path", length("path") - length(substring_index("path", "/", -1)))
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("/"), concat(origin, reference))
        .when(reference.startswith("?"), concat(origin, "path", reference))
        .otherwise(
            concat(origin, when(base_path == "", "/").otherwise(base_path), reference)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Normalize a path by resolving its ``.`` and ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        child = array_append(acc, segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), normalized_path).otherwise(path)
