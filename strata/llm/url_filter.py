"""URL filtering using host rules and an arbitrarily large blocklist of individual URLs.

A size-bounded blocked Bloom filter (Putze, Sanders and Singler, 2007) is built from the blocklist and
broadcast. Only the pages that might match are shuffled for an exact join with the blocklist.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.expressions import lower_ascii
from strata.operators.skew import lookup_join
from strata.session import materialize

ALLOW, BLOCK = "allow", "block"

# A block is one cache line, and a URL sets one bit in each of its words. At this load the false positive
# rate is about 0.1%. The filter is capped at 64 MiB; larger blocklists send more false positives to the join.
WORDS_PER_BLOCK = 8
URLS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 20

# Captures the scheme, authority, path and query of a URL.
_URL_PATTERN = r"(?s)\A(.*?)://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify a campaign or a click, not a page.
_TRACKING_PARAM_PATTERN = r"(?i)\A(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_idx), F.lit(""))


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, default port, `www.`, fragment, tracking parameters and repeated or trailing
    slashes. Lowercases the host and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        lower_ascii(_extract_url_part(url, 2)),
        r"\A(.*@)?(www\.)?|\.?(:(80|443)?)?\z",
        "",
    )
    path = F.regexp_replace(_extract_url_part(url, 3), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 4), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _bloom_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("canonical"), F.lit(num_blocks))


def _bloom_bit_masks() -> dict[str, Column]:
    """Return the bit mask of `canonical` for each word in its block. `shiftleft` takes the shift amount modulo 64."""
    return {
        f"word_{word}": F.expr(f"shiftleft(1L, hash(xxhash64(canonical), {word}))")
        for word in range(WORDS_PER_BLOCK)
    }


def probe_bloom_filter(
    pages: DataFrame, blocked_urls: DataFrame, num_blocks: int
) -> DataFrame:
    """Add a `possible` column that is false if a page's `canonical` URL is definitely not in `blocked_urls`."""
    masks = _bloom_bit_masks()
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in masks.items())
    bloom = blocked_urls.groupBy(_bloom_block_id(num_blocks).alias("block")).agg(
        *word_aggs
    )
    might_contain = F.col("canonical").isNotNull()
    for word, mask in masks.items():
        might_contain &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
    probed = pages.withColumn("block", _bloom_block_id(num_blocks)).join(
        F.broadcast(bloom), "block", "left"
    )
    return probed.select(*pages.columns, might_contain.alias("possible"))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`), returning `page_id`, `host`, `path`, `rule`, `verdict` and `listed`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is
    blocked when its canonical URL equals that of any `url` in `blocklist`.

    A null URL, or one without `://`, gets an empty host and path and is allowed. Duplicate rows and rows with a
    null id are classified normally. Null or duplicate blocklist entries and other columns are ignored.
    """
    url = F.col("url").cast("string")
    entries = blocklist.select(canonicalize_url(url).alias("canonical")).distinct()
    blocked_urls = materialize(entries, "listed-urls").dropna()
    num_blocks = min(max_blocks, blocked_urls.count() // URLS_PER_BLOCK + 1)

    parsed = pages.select(
        "page_id",
        lower_ascii(_extract_url_part(url, 2)).alias("host"),
        _extract_url_part(url, 3).alias("path"),
        canonicalize_url(url).alias("canonical"),
    )
    probed = materialize(
        probe_bloom_filter(parsed, blocked_urls, num_blocks), "screened-urls"
    )
    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    joined_candidates = lookup_join(
        probed.filter("possible"), blocklist_lookup, ["canonical"], "left"
    )
    flagged_pages = joined_candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})

    rule = _match_longest_rule(rules)
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    return flagged_pages.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "listed",
    )
