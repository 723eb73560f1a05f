"""Judge page urls by host and path rules, and pass decisions on to aliases of a page.

1. A url is judged by the longest rule that fits its host and path.
2. Pages that no rule fits may still be another address of a page that one fits.  Two addresses are
   aliases if one redirects to the other (a refresh tag, or the redirects that servers customarily
   make) or names it as its canonical link.  Aliases of aliases are aliases too, so the decisions are
   gathered over the connected components of these links.
3. An address without a rule is blocked if an alias is, unless another alias is explicitly allowed.

Everything is computed by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmart.llm.components import connected_components
from postmart.llm.tables import PAGES, stored
from postmart.tables import read_table

ALLOW = "allow"
BLOCK = "block"


class Rule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: The policy of the query.
RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
#: Parameters that only tell where a visitor came from.
_TRACKING = r"(?<=[?&])(utm_[^=&]*|gclid|fbclid|msclkid)=[^&]*(&|$)"
_VALUE = r"""\s*=\s*["']?\s*([^"'\s>]+)"""
_CANONICAL = r"""(?i)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref""" + _VALUE
_REFRESH = r"""(?i)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl""" + _VALUE


def _part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, number)


def host(url: Column) -> Column:
    """The text from the first ``://`` up to the path, with A-Z as a-z; empty without ``://``."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """The text between host and query; empty without ``://``."""
    return _part(url, 2)


def fitting_rule(host_: Column, path_: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``, else null.

    Among rules of equal length an allowing one comes first.  The rules are a policy kept by hand:
    they become one expression.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for one in sorted(rules, key=lambda one: (len(one.host + one.path), one.verdict == ALLOW)):
        inside = (host_ == one.host) | host_.endswith("." + one.host)
        verdict = F.struct(F.lit(one.host + one.path).alias("rule"), F.lit(one.verdict).alias("verdict"))
        found = F.when(inside & path_.startswith(one.path), verdict).otherwise(found)
    return found


def address(url: Column) -> Column:
    """What names a page: host, path and query.  Null for a text that is no url."""
    return F.when(_part(url, 1) != "", F.concat(host(url), path(url), _part(url, 3)))


def redirected(url: Column) -> Column:
    """Where servers customarily redirect a url: without ``www.``, closing slash, index page and tracking."""
    plain_path = F.regexp_replace(path(url), r"(/index\.html?|/)$", "")
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), _TRACKING, ""), r"[?&]$", "")
    return F.concat(F.lit("http://"), F.regexp_replace(host(url), r"^www\.", ""), plain_path, query)


def _absolute(target: Column, url: Column) -> Column:
    """A link target as a full url; null if there is none."""
    origin = F.concat(F.lit("http://"), _part(url, 1))
    folder = F.regexp_replace(path(url), r"[^/]*$", "")
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), target))
    )
    return F.when(target != "", F.replace(full, F.lit("&amp;"), F.lit("&")))


def _node(url: Column) -> Column:
    """A 16-byte name of a url's address."""
    return F.unhex(F.md5(address(url)))


def alias_links(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Links between addresses of one page: ``a``, ``b`` and what the rules say of each."""
    url = F.col("url")

    def end(url_: Column) -> Column:
        return F.struct(_node(url_).alias("node"), fitting_rule(host(url_), path(url_), rules)["verdict"].alias("verdict"))

    named = [F.regexp_extract(F.coalesce(F.col("html"), F.lit("")), tag, 1) for tag in (_CANONICAL, _REFRESH)]
    return (
        pages.select(url.cast("string").alias("url"), F.col("html").cast("string").alias("html"))
        .filter(address(url).isNotNull())
        .select("url", F.explode(F.array(redirected(url), *(_absolute(target, url) for target in named))).alias("target"))
        .select(end(url).alias("a"), end(F.col("target")).alias("b"))
        .filter("a.node != b.node")
    )


def blocked_aliases(links: DataFrame) -> DataFrame:
    """Linked addresses whose aliases are blocked and never explicitly allowed: ``node``."""
    components = connected_components(links.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
    ruled = links.select(F.explode(F.array("a", "b")).alias("end")).select("end.*").filter("verdict IS NOT NULL").distinct()
    blocked = (
        ruled.join(components, "node").groupBy("component")
        .agg(F.bool_or(F.col("verdict") == ALLOW).alias("allowed"))
        .filter("NOT allowed").select("component")
    )
    return components.join(blocked, "component", "left_semi").select("node")


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rule`` is the text of the rule that fits, or null.  Then the verdict is that of the page's aliases:
    ``block`` if rules block some and allow none, else ``allow``.  A null url, or one without ``://``, has an
    empty host and path and is allowed.  Rows stay as they are, repeated ones and those without
    ``page_id`` included.  Only ``page_id``, ``url`` and ``html`` are read.
    """
    aliases = blocked_aliases(stored(alias_links(pages, rules), "url-links")).withColumn("alias_blocked", F.lit(True))
    url = F.col("url").cast("string")
    judged = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), _node(url).alias("node"))
    fits = fitting_rule(F.col("host"), F.col("path"), rules)
    return judged.join(aliases, "node", "left").select(
        "page_id", "host", "path", fits["rule"].alias("rule"),
        F.coalesce(fits["verdict"], F.when(F.col("alias_blocked"), BLOCK).otherwise(ALLOW)).alias("verdict"),
    )


def run_url_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all pages by the policy in ``RULES``."""
    return judge(read_table(spark, tables_dir, PAGES))
