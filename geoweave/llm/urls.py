"""Address filtering with block decisions that follow redirects and canonical links.

Explicit rules decide first. An address without a rule takes the decision of its
aliases: all addresses that redirects and canonical links connect, found as
connected components. Among aliases one explicit allow outweighs any block. The rules judge every
address that a link names, whether or not there is a page for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.common import materialize
from geoweave.llm.components import connected_components


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Where a page names another address for itself: canonical link, forwarding header, preview address.
LINKS = (
    r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<link\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)[^>]*\brel\s*=\s*["']?canonical\b""",
    r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<meta\b[^>]*\bproperty\s*=\s*["']?og:url\b[^>]*\bcontent\s*=\s*["']?([^"'\s>]+)""",
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def home_address(url: Column) -> Column:
    """The address that a site's variants of one page redirect to: no scheme, ``www`` or
    ``m`` prefix, query, fragment, closing slash or ``.html``."""
    return F.concat(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), F.regexp_replace(path_of(url), r"(/|\.html)$", ""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each address with the full form of those that its page names; malformed ones are left out."""
    for batch in batches:
        found = []
        for src, named in zip(batch.column("src").to_pylist(), batch.column("named").to_pylist(), strict=True):
            for link in named:
                try:
                    found.append((src, urljoin(src, link)))
                except ValueError:
                    continue
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["src", "dst"])


def named_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)``: each page's address and the full addresses that its HTML names for it."""
    named = F.flatten(F.array(*[F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(p), 1) for p in LINKS]))
    return (pages.where(F.col("url").contains("://")).select(F.col("url").alias("src"), named.alias("named"))
            .where(F.size("named") > 0).mapInArrow(_resolve, "src string, dst string").where(F.col("dst").contains("://")))


def url_verdicts(pages: DataFrame, links: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` for every row of ``pages``.

    ``pages`` has ``page_id, url, html``, ``links`` more ``(src, dst)`` redirects
    between addresses. A null url, or one without ``://``, has empty host and path, no
    aliases, and is allowed. Pages with the same url get the same verdict; an
    address that neither rules nor aliases decide is allowed. Other columns are
    ignored.
    """
    named = materialize(named_links(pages) if links is None else named_links(pages).union(links.select("src", "dst")))
    ends = named.select(F.explode(F.array("src", "dst")).alias("node"))
    address = pages.select(F.col("url").alias("node")).union(ends).where(F.col("node").contains("://"))
    edges = named.union(address.select("node", home_address(F.col("node"))))
    judged = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    alias = connected_components(edges)
    found = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)
    explicit = address.select("node", found["verdict"].alias("verdict")).where("verdict is not null").distinct()
    # "allow" sorts before "block", so the least verdict gives allow its precedence.
    spread = explicit.join(alias, "node").groupBy("component").agg(F.min("verdict").alias("inherited"))
    inherited = alias.join(spread, "component").select(F.col("node").alias("url"), "inherited")
    return judged.join(inherited, "url", "left").select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))
