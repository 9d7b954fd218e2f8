"""Filter URLs with pattern rules indexed by their rarest literal token.

A rule can only match a URL that contains all of its literal tokens, so each rule is indexed by the token
that occurs in the fewest URLs. URLs are joined to this index on their tokens, and regular expressions are
evaluated only for the resulting candidates, regardless of the total number of rules.

Patterns use common blocklist syntax and match the URL with its scheme removed and its host lowercased:
a leading ``||`` anchors at the host or any of its subdomains, ``*`` matches any text, and ``^`` matches
any character other than an ASCII letter or digit, or the start or end of the URL.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common.frames import (
    left_join_null_safe,
    broadcast_if_small,
    materialize_compacted,
    expand_struct,
)
from riskloom.sources.tables import create_local_dataframe

ALLOW, BLOCK = "allow", "block"
# Catch-all token added to every URL, used to index rules that have no literal token.
ANY_URL = ""
_WILDCARDS = {"*": ".*", "^": r"(?:\A|\z|[^A-Za-z0-9])"}
# URL keywords that indicate gambling, adult, pharmacy, advertising and link-farm pages.
UNWANTED_PHRASES = (
    "ads-track",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "cheap-pills",
    "escort",
    "link-farm",
    "poker",
    "porn",
    "spam-farm",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule. The highest-priority match applies, with ties going to the first listed."""

    name: str
    pattern: str
    verdict: str = BLOCK
    priority: int = 0

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str = "/") -> "UrlRule":
        """Create a rule for a path prefix on a host and its subdomains. Longer rules take priority."""
        return cls(host + path, f"||{host}{path}", verdict, len(host + path))

    @classmethod
    def for_phrase(cls, phrase: str) -> "UrlRule":
        """Create a rule that blocks URLs containing the phrase as whole words. Site rules take priority."""
        return cls(phrase, f"^{phrase}^")

    @property
    def regex(self) -> str:
        anchor = r"\A(?:[^/?#]*\.)?" if self.pattern.startswith("||") else ""
        parts = re.split(r"([*^])", self.pattern.removeprefix("||"))
        return (
            "(?s)"
            + anchor
            + "".join(_WILDCARDS.get(part) or re.escape(part) for part in parts)
        )

    @property
    def tokens(self) -> list[str]:
        """Tokens required in every matching URL: those not adjacent to ``*`` or an unanchored end."""
        delimited_tokens = re.findall(
            r"(?<![*A-Za-z0-9])[A-Za-z0-9]+(?![*A-Za-z0-9])", f"*{self.pattern}*"
        )
        return sorted(set(delimited_tokens)) or [ANY_URL]


UNWANTED_TOPIC_RULES = tuple(map(UrlRule.for_phrase, UNWANTED_PHRASES))


def parse_url(url: Column) -> Column:
    """Parse a URL into a struct of ``host`` (ASCII-lowercased), ``path`` and ``rest`` (query and fragment).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. All three fields are empty if
    the URL is null or has no ``://``.
    """
    pattern = r"(?s)://([^/?#]*)([^?#]*)(.*)"
    host, path, rest = (
        F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return F.struct(host.alias("host"), path.alias("path"), rest.alias("rest"))


def apply_url_rules(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Match the ``url`` column against the rules and add ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the name of the applied rule. If none matches, it is null and the verdict is ``default``.
    URLs that are null or have no ``://`` are treated as empty strings. URLs are deduplicated before
    matching, so each is evaluated once.
    """
    parts = parse_url(F.col("url"))
    normalized_url = F.concat(parts.host, parts.path, parts.rest)
    distinct_urls = materialize_compacted(
        pages.select(normalized_url.alias("address")).distinct()
    )
    tokens = F.array_union(F.split("address", "[^A-Za-z0-9]+"), F.array(F.lit(ANY_URL)))
    url_tokens = distinct_urls.select("address", F.explode(tokens).alias("token"))
    best_matches = (
        url_tokens.join(
            broadcast_if_small(build_rule_index(url_tokens, rules)), "token"
        )
        .where(F.regexp_like("address", "regex"))
        .groupBy(F.xxhash64("address").alias("address_key"))
        .agg(F.min(F.struct("rank", "rule", "verdict")).alias("first"))
        .select("address_key", "first.rule", "first.verdict")
    )
    joined = left_join_null_safe(
        expand_struct(pages, parts.dropFields("rest")),
        F.xxhash64(normalized_url),
        broadcast_if_small(best_matches),
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def build_rule_index(url_tokens: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Index each rule by its least frequent ``token`` in the URLs. A lower ``rank`` takes precedence."""
    ranked = enumerate(sorted(rules, key=lambda rule: -rule.priority))
    rule_tokens = create_local_dataframe(
        url_tokens.sparkSession,
        (
            (rank, rule.name, rule.verdict, rule.regex, token)
            for rank, rule in ranked
            for token in rule.tokens
        ),
        "rank int, rule string, verdict string, regex string, token string",
    )
    occurrences = url_tokens.select("token").join(
        broadcast_if_small(rule_tokens.select("token").distinct()), "token"
    )
    rarest_token = F.min(F.struct(F.zeroifnull("count"), "token")).token
    return (
        rule_tokens.join(occurrences.groupBy("token").count(), "token", "left")
        .groupBy("rank", "rule", "verdict", "regex")
        .agg(rarest_token.alias("token"))
    )
