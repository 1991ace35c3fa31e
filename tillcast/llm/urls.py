"""URL verdicts from large lists, with DataFrame functions only.

All list entries go into a blocked Bloom filter of bounded size. A URL offers
the entries that could apply to it; those that the filter lets pass meet the
list in a hash join, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Prefix rules of a list: host (with its subdomains), start of the path, verdict.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: Words in host names that put a page's canonical URL on the blocked list.
BLOCKED_HOST_WORDS = ("pills", "casino", "poker", "viagra", "jackpot", "porn", "payday", "replica", "spam")

#: Visible words that a page needs to stay off the blocked list.
LEAST_WORDS = 50

#: Blocks of 64 bits in the filter: 8 MB at most; a longer list lets more pass to the join.
MOST_BLOCKS = 1 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in
    lower case, and from there up to ``?`` or ``#``; both empty without it."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def canonical(host: Column, path: Column) -> Column:
    """A page's address without scheme, ``www.``, query, fragment and closing slashes."""
    return F.concat(F.lit("="), F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, r"/+$", ""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four of a block's 64 bits."""
    code = F.xxhash64(key, F.lit(1))
    parts = [F.call_function("shiftleft", F.lit(1).cast("long"),
                             F.shiftrightunsigned(code, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3])


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with one array: the bits of every block."""
    filled = keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"))
    return (every.join(filled, "block", "left")
            .select(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("b"))
            .agg(F.transform(F.array_sort(F.collect_list("b")), lambda b: b["bits"]).alias("filter")))


def filter_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame, url: str = "url") -> DataFrame:
    """Judge every URL by prefix rules and, where none fits, by a list of pages.

    ``rules`` has host, path and verdict; a rule fits its host and all
    subdomains if the URL's path starts with the rule's, and the longest
    wins. ``blocked`` has one column of URLs; a URL is blocked if it is
    canonically equal to one, and allowed otherwise. Adds ``host``, ``path``,
    ``rule`` (host and path of the rule, or null) and ``verdict``, replacing
    columns of these names. Null URLs and URLs without ``://`` have an empty
    host and path and are allowed; rows with null in a list do nothing; of
    rules for one host and path, the verdict last in the alphabet holds.
    """
    others = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict"}]
    listed_host, listed_path = host_and_path(blocked[blocked.columns[0]])
    entries = (rules.dropna().groupBy(F.concat("host", "path").alias("key"), F.length("path").alias("size"))
               .agg(F.max("verdict").alias("listed_verdict"))
               .unionByName(blocked.where(listed_host != "").select(
                   canonical(listed_host, listed_path).alias("key"), F.lit(None).cast("int").alias("size"),
                   F.lit("block").alias("listed_verdict")).distinct()))
    blocks = 1 << 10
    while blocks < min(MOST_BLOCKS, entries.count() // 5):
        blocks *= 2
    bits = bloom_filter(entries, blocks).scalar()
    sizes = entries.agg(F.coalesce(F.collect_set("size"), F.array().cast("array<int>"))).scalar()

    host, path = host_and_path(F.col(url))
    parts = F.split("_host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    fitting = F.filter("_sizes", lambda n: n <= F.length("_path"))
    prefixes = F.flatten(F.transform(ends, lambda end: F.transform(
        fitting, lambda n: F.concat(end, F.substring(F.col("_path"), F.lit(1), n)))))
    offered = F.when(F.col("_host") == "", F.array().cast("array<string>")).otherwise(
        F.concat(prefixes, F.array(canonical(F.col("_host"), F.col("_path")))))
    may_hold = lambda key: F.get("_bits", _block(key, blocks)).bitwiseAND(_bits(key)) == _bits(key)
    row = F.monotonically_increasing_id()

    passed = (pages.select(F.struct(*others).alias("_row"), F.coalesce(host, F.lit("")).alias("_host"),
                           F.coalesce(path, F.lit("")).alias("_path"), row.alias("_at"))
              .withColumns({"_bits": bits, "_sizes": sizes})
              .withColumn("_keys", F.filter(offered, may_hold)).drop("_bits", "_sizes")
              # Rows that pass no entry get a key of their own, so that they spread.
              .withColumn("key", F.explode(F.when(F.size("_keys") > 0, F.col("_keys"))
                                           .otherwise(F.array(F.concat(F.lit("#"), "_at"))))).drop("_keys"))
    hit = F.when(F.col("listed_verdict").isNotNull(), F.struct(
        F.col("size").isNotNull().alias("is_rule"), F.length("key").alias("length"), "key", "listed_verdict"))
    judged = (passed.join(entries, "key", "left").groupBy("_at")
              .agg(F.first("_row").alias("_row"), F.first("_host").alias("host"), F.first("_path").alias("path"),
                   F.max(hit).alias("_hit")))
    return judged.select("_row.*", "host", "path", F.when(F.col("_hit.is_rule"), F.col("_hit.key")).alias("rule"),
                         F.coalesce("_hit.listed_verdict", F.lit("allow")).alias("verdict"))


def visible_words(html: Column) -> Column:
    """Number of words of a page outside scripts, styles and tags."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return F.size(F.filter(F.split(text, r"\s+"), lambda word: word != ""))


def worthless_pages(pages: DataFrame, url: str = "url", html: str = "html",
                    words: tuple[str, ...] = BLOCKED_HOST_WORDS, least: int = LEAST_WORDS) -> DataFrame:
    """URLs of pages that say too little to train on, or whose host name holds
    a listed word. As a blocked list they also bar every other spelling of
    these pages' addresses. Pages without html have no words."""
    host, _ = host_and_path(F.col(url))
    thin = F.coalesce(visible_words(F.col(html)), F.lit(0)) < least
    return pages.where(host.rlike("|".join(words)) | thin).select(url)
