"""URL filters: host and path rules first, then a list of blocked URLs behind a blocked Bloom filter.

The filter is a table of small bit blocks, one bit per word of the block for each
listed URL. A page needs only its own block to see that its URL cannot be listed;
the few that may be are joined with the list itself, which removes false hits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of a filter block; a listed URL sets one bit in each.
BLOCK_WORDS = 4
#: Filter bits per listed URL: about one page in 200 passes by mistake.
BITS_PER_URL = 16


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_part(url: str | Column, part: int) -> Column:
    """Host (1, A-Z lower-cased) or path (2) of a URL; empty for null or a text without ``://``."""
    found = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", part), F.lit(""))
    return _lower(found) if part == 1 else found


def canonical_url(url: str) -> Column:
    """One spelling of a URL: host without ``www.``, path without a final slash, query without tracking parameters.

    A text without ``://`` is read as host and path.
    """
    parts = r"^(?:[^/?#]*://|//)?([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    query = F.coalesce(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), F.lit(""))
    query = F.regexp_replace(query, r"(^|&)(utm_[^=&]*|ref|fbclid|gclid)(=[^&]*)?(?=&|$)", "")
    host = F.regexp_replace(_lower(host), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(path, r"/+$", "")
    return F.concat(host, path, F.when(F.length(query) > 0, F.concat(F.lit("?"), F.ltrim(query, F.lit("&")))).otherwise(""))


def _block(url: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bit(url: str, word: int) -> Column:
    at = F.pmod(F.shiftright(F.xxhash64(url, F.lit("bit")), 6 * word), F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter: each ``block`` that is not empty, with its ``words``."""
    words = F.array(*[F.bit_or(_bit("url", i)) for i in range(BLOCK_WORDS)])
    return listed.groupBy(_block("url", blocks).alias("block")).agg(words.alias("words"))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judge every page by its ``url``.

    A rule fits its host and all subdomains if the path begins with the rule's;
    of several the longest decides. Where no rule fits, a URL is blocked if its
    canonical form is among those of ``listed`` (column ``url``). Adds ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict``; columns of these names
    are replaced, all others stay, whatever their names. Rows that repeat are judged
    alike. A null URL fits no rule and no list entry.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    page = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page")  # so that helper columns clash with none of its own
    pages = pages.select(page, "url").withColumns({"host": url_part("url", 1), "path": url_part("url", 2)})
    rule = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        fits = (F.col("host") == r.host) | F.col("host").endswith("." + r.host)
        rule = F.when(fits & F.col("path").startswith(r.path), r.host + r.path).otherwise(rule)
    ruled = F.lit("allow")
    for r in rules:
        ruled = F.when(F.col("rule") == r.host + r.path, r.verdict).otherwise(ruled)

    listed = listed.where("url is not null").select(canonical_url("url").alias("url")).distinct()
    blocks = 1 + listed.count() * BITS_PER_URL // (64 * BLOCK_WORDS)
    open_url = F.when(rule.isNull(), canonical_url("url"))  # null where a rule decides
    spread = F.pmod(F.xxhash64("host", "path"), F.lit(blocks))  # pages that need no block are dealt out evenly
    pages = pages.withColumn("rule", rule).withColumn("url", open_url)
    pages = pages.withColumn("block", F.when(F.col("url").isNull(), spread).otherwise(_block("url", blocks)))
    pages = pages.join(bloom_blocks(listed, blocks), "block", "left")
    possible = F.col("url").isNotNull()
    for i in range(BLOCK_WORDS):
        possible = possible & (F.col("words")[i].bitwiseAND(_bit("url", i)) != 0)
    possible = F.coalesce(possible, F.lit(False))
    out = ["page.*", "host", "path", "rule"]
    hits = pages.where(possible).join(listed.withColumn("listed", F.lit("block")), "url", "left")
    return hits.select(*out, F.coalesce("listed", F.lit("allow")).alias("verdict")).union(pages.where(~possible).select(*out, ruled.alias("verdict")))
