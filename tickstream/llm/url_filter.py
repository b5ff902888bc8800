"""Block and allow rules for urls, carried over to redirect and canonical aliases.

Two urls are aliases when one redirects to the other or names it as its
canonical address.  Aliases form groups (connected components), and a block
decision on one member holds for all members that no rule judges themselves.
An explicit allow takes precedence: it holds for its own url whatever the
group says, and it keeps the other members of its group from being blocked by
inheritance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.graph import connected_components

ALLOW, BLOCK = "allow", "block"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``host, path, action`` rows from a list, for rule sets kept in code or configuration."""
    rows = [F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(action).alias("action")) for host, path, action in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, action`` of the longest rule that fits each distinct url.

    A rule ``(host, path, action)`` fits its host and all subdomains when the
    url's path starts with the rule's path.  Each url is looked up under every
    parent domain of its host, so the join is an equality join whatever the
    number of rules.  Of two rules of one length, allow wins, then the first by
    name.
    """
    labels = F.split("_host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    split = urls.where(F.col("url").isNotNull()).select("url").distinct().select("url", url_host(F.col("url")).alias("_host"), url_path(F.col("url")).alias("_path"))
    fits = (
        split.where(F.col("_host") != "")
        .select("url", "_path", F.explode(parents).alias("host"))
        .join(rules.where("host != '' AND path IS NOT NULL").distinct(), "host")
        .where(F.col("_path").startswith(F.col("path")))
    )
    rule = F.concat("host", "path")
    best = F.min(F.struct((-F.length(rule)).alias("size"), F.col("action"), rule.alias("rule")))
    return fits.groupBy("url").agg(best.alias("_best")).select("url", "_best.rule", "_best.action")


def page_links(pages: DataFrame) -> DataFrame:
    """``src, dst`` urls from the canonical links and timed redirects in the pages' html.

    Relative addresses are resolved against the page's url; pages without url
    or html, and empty addresses, give no link.
    """
    attribute = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""

    def value(tag: Column, name: str) -> Column:
        pattern = rf"(?i)\b{name}{attribute}"
        return F.concat(*[F.coalesce(F.regexp_extract(tag, pattern, i), F.lit("")) for i in (1, 2, 3)])

    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), F.lit(0))
    wanted = F.filter(tags, lambda t: t.rlike(r"""(?i)\b(rel\s*=\s*["']?canonical|http-equiv\s*=\s*["']?refresh)\b"""))
    found = pages.where("url IS NOT NULL AND html IS NOT NULL").select("url", F.explode(wanted).alias("_tag"))
    content = F.trim(F.regexp_extract(value(F.col("_tag"), "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1))
    target = F.replace(F.when(F.col("_tag").rlike("(?i)^<link"), F.trim(value(F.col("_tag"), "href"))).otherwise(content), F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract("url", r"^([^:/?#]*):", 1)
    origin = F.regexp_extract("url", r"^(?s:.*?)://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(F.col("url")), r"^(?s:.*)/", 0)
    absolute = (
        F.when(F.col("_to").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("_to"))
        .when(F.col("_to").startswith("//"), F.concat(scheme, F.lit(":"), "_to"))
        .when(F.col("_to").startswith("/"), F.concat(origin, "_to"))
        .when(F.col("_to").startswith("?"), F.concat(origin, url_path(F.col("url")), "_to"))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), "_to"))
    )
    return found.select("url", target.alias("_to")).where("_to != ''").select(F.col("url").alias("src"), absolute.alias("dst"))


def alias_key(url: Column) -> Column:
    """The address that aliases are compared by.

    It has no fragment, scheme and host are in lower case, and the steps ``.``
    and ``..`` of the path are resolved.
    """
    bare = F.regexp_extract(url, r"^[^#]*", 0)
    origin = F.regexp_extract(bare, r"^(?s:.*?)://[^/?#]*", 0)
    path = url_path(bare)
    steps = F.split(path, "/")
    walk = lambda done, x: F.when(x == ".", done).when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(x)))
    # A path that ends in such a step names a folder.
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), walk)
    folder = F.when(path.rlike(r"/\.\.?$"), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    resolved = F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(F.concat(walked, folder), "/"))).otherwise(path)
    rest = F.substr(bare, F.length(origin) + F.length(path) + 1)
    return F.when(origin == "", bare).otherwise(F.concat(ascii_lower(origin), resolved, rest))


def judge_urls(urls: DataFrame, links: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict, reason`` for each distinct non-NULL url of ``urls``.

    ``links`` (``src, dst``) are redirects and canonical links.  ``reason`` is
    ``rule`` (the url's own rule), ``alias`` (inherited) or ``default`` (no rule
    in the whole group: allowed).
    """
    edges = links.select(alias_key(F.col("src")).alias("src"), alias_key(F.col("dst")).alias("dst")).where("src != dst").distinct().checkpoint()
    members = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    groups = connected_components(members, edges)
    own = matching_rules(urls.select("url").unionByName(members.select(F.col("node").alias("url"))), rules)
    inherited = (
        groups.join(own.withColumnRenamed("url", "node"), "node")
        .groupBy("component")
        .agg(F.min("action").alias("inherited"))  # 'allow' sorts before 'block'
        .join(groups, "component")
        .select(F.col("node").alias("_key"), "inherited")
    )
    judged = urls.where(F.col("url").isNotNull()).select("url").distinct().join(own, "url", "left").withColumn("_key", alias_key(F.col("url")))
    return judged.join(inherited, "_key", "left").select(
        "url",
        "rule",
        F.coalesce("action", "inherited", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("action").isNotNull(), "rule").when(F.col("inherited").isNotNull(), "alias").otherwise("default").alias("reason"),
    )


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, reason`` for every row of ``pages`` (``page_id, url, html``).

    Pages without url have an empty host and path and are allowed.  Other
    columns of ``pages`` are ignored; repeated rows are each judged.
    """
    named = pages.select("page_id", "url")
    judged = judge_urls(named, page_links(pages), rules)
    return named.join(judged, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"),
        F.coalesce("reason", F.lit("default")).alias("reason"),
    )
