"""Apply URL allow and block rules, propagating blocks to every alias of a blocked page.

A blocked page is often reachable at another URL. URLs connected by redirects or canonical links
are treated as the same page, so a block propagates through their connected component. Only
built-in DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    left,
    length,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    substring_index,
    when,
)

from ticketmart.llm import urls
from ticketmart.operators.components import connected_components
from ticketmart.storage.scratch import materialize

RULE_SCHEMA = "host string, path string, action string"
ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    A rule (``host``, ``path``, ``action``) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence, then the longer host, then ``allow``. A URL
    with no matching rule is blocked if a rule blocks any of its aliases, crawled or not, and is allowed
    otherwise. An inherited block therefore never overrides an explicit ``allow``. Aliases come from
    canonical links and meta refresh tags in the HTML, the optional ``redirects`` (``url``,
    ``location``), and :func:`urls.normalize_url`.

    Returns one row per input row: ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` (host
    and path), the ``verdict``, and for inherited blocks the blocking rule that sorts first as ``alias_rule``.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    Null or empty HTML has no links, and long HTML is not truncated. Duplicate rows and null ids are
    classified normally. Rules without a host or a valid action are ignored, and rules without a path
    match all paths. Other columns are ignored. Empty ``pages`` returns no rows, and empty ``rules``
    allows everything.
    """
    crawled = materialize(
        pages.select(
            monotonically_increasing_id().alias("row"),
            "page_id",
            "url",
            urls.extract_alias_urls(col("html")).alias("locations"),
        )
    )
    links = crawled.select("url", explode("locations").alias("location"))
    if redirects is not None:
        links = links.union(redirects.select("url", "location"))
    links = materialize(
        links.select(
            "url", urls.resolve_url(col("url"), col("location")).alias("target")
        )
    )

    link_urls = links.select(explode(array("url", "target")).alias("url")).distinct()
    all_urls = crawled.drop("locations").unionByName(
        link_urls, allowMissingColumns=True
    )
    with_rules = _with_best_matching_rule(all_urls, rules).withColumn(
        "node", urls.normalize_url(col("url"))
    )
    edges = links.select(
        *(urls.normalize_url(col(name)) for name in links.columns)
    ).toDF("a", "b")
    # Assign each URL that cannot be normalized its own isolated node.
    with_rules = with_rules.withColumn(
        "node", coalesce("node", concat(lit("#"), "row"))
    )
    with_components = materialize(
        with_rules.join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
        .drop("node")
    )

    blocked = (
        with_components.filter(col("action") == BLOCK)
        .groupBy("component")
        .agg(F.min("rule").alias("blocker"))
    )
    inherited_action = when(col("blocker").isNotNull(), BLOCK)
    return (
        with_components.filter("row is not null")
        .join(materialize(blocked), "component", "left")
        .select(
            "page_id",
            "url",
            urls.extract_host(col("url")).alias("host"),
            urls.path(col("url")).alias("path"),
            "rule",
            coalesce("action", inherited_action, lit(ALLOW)).alias("verdict"),
            when(col("action").isNull(), col("blocker")).alias("alias_rule"),
        )
    )


def _with_best_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``action`` to distinct rows with a ``url`` column.

    Two equi-joins keep this linear for any number of rules: the first joins on host suffix to get the
    rule path lengths, and the second joins on the URL's path prefixes of those lengths to get the rules.
    """
    valid_rules = rules.filter(
        col("action").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        urls.ascii_lower(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )
    valid_rules = materialize(
        valid_rules.groupBy("suffix", "prefix").agg(F.min("action").alias("action"))
    )
    prefix_lengths = valid_rules.groupBy("suffix").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    max_labels = valid_rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1

    candidates = (
        df.withColumns(
            {"host": urls.extract_host(col("url")), "path": urls.path(col("url"))}
        )
        .withColumn("suffix", explode(_host_suffixes(col("host"), max_labels)))
        .join(prefix_lengths, "suffix", "left")
        .withColumn("length", explode_outer("lengths"))
        .withColumn("prefix", left("path", col("length")))
        .join(valid_rules, ["suffix", "prefix"], "left")
    )
    rule = concat("suffix", "prefix")
    precedence = struct(length(rule), length("suffix"), rule.alias("rule"), "action")
    best_match = F.max(when(col("action").isNotNull(), precedence)).alias("best")
    return (
        candidates.groupBy(df.columns)
        .agg(best_match)
        .select(*df.columns, "best.rule", "best.action")
    )


def _host_suffixes(host: Column, max_labels: int) -> Column:
    return array_distinct(
        array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
    )
