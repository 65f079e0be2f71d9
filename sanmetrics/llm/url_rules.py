"""Classify URLs against a large set of pattern rules using native Spark functions.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to the
index on their tokens, so regular expressions are evaluated only for candidate rules.

Rules use ad blocker syntax and match anywhere in the host, path and query:

- ``*`` matches any text, and ``^`` matches either end of the URL or any character other than an
  ASCII letter or digit. Matching is case-insensitive.
- A leading ``||`` marks a site rule, such as ``||example.org/es/``. It matches that host and its
  subdomains, and its path is case-sensitive.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from sanmetrics.llm.corpus import add_row_key
from sanmetrics.operators.skew import lookup_join
from sanmetrics.session import checkpoint

ALLOW, BLOCK = "allow", "block"
DOMAIN_ANCHOR = "||"

# Patterns that indicate spam, adult sites and pages with no original content.
JUNK_PATTERNS = (
    "^casino^",
    "^pills^",
    "^porn^",
    "^spam^",
    "^viagra^",
    "^xxx^",
    "/cart^",
    "/checkout^",
    "/wp-login.php",
    "^sessionid=",
)

# Catch-all token added to every URL, used to index rules that have no complete token.
_ANY_URL = ""
_HOST_PATH_QUERY = "://([^/?#]*)([^?#]*)([^#]*)"


def create_rules_df(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """Build the ``rule`` and ``action`` DataFrame for ``classify_urls`` from a small mapping."""
    action_map = create_map(*(lit(part) for pair in actions.items() for part in pair))
    entries = explode(action_map.cast("map<string, string>")).alias("rule", "action")
    return spark.range(0, 1, 1, 1).select(entries)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    Site rules take precedence, then longer rules, then ``block`` rules. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an
    empty host and path. Duplicate rows and null ids are preserved. Rules that are empty or contain
    a null are ignored, and the rest are deduplicated.
    """
    urls = _parse_urls(add_row_key(pages.select("page_id", "url"), "page_id", "url"))
    tokens = regexp_extract_all(_ascii_lower("subject"), lit("[a-z0-9]+"), 0)
    url_tokens = urls.withColumn(
        "token", explode(array_union(tokens, array(lit(_ANY_URL))))
    )
    index = checkpoint(index_rules(rules, url_tokens.select("token")))
    candidates = lookup_join(url_tokens, index, ["token"])
    matches = candidates.where(regexp_instr("subject", col("regex")) > 0)
    priority = struct(
        "is_site", length("rule"), col("action") == BLOCK, "rule", "action"
    )
    best_matches = matches.groupBy("key").agg(F.max(priority).alias("winner"))
    verdict = coalesce("winner.action", lit(default)).alias("verdict")
    classified = urls.join(best_matches, "key", "left")
    return classified.select("row.page_id", "host", "path", "winner.rule", verdict)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    rules = rules.select("rule", "action").dropna().where("rule != ''").distinct()
    # Skip tokens next to a wildcard or either end of the rule: they may be part of a longer token.
    token_pattern = lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    tokens = explode_outer(regexp_extract_all(_ascii_lower("rule"), token_pattern, 0))
    rule_tokens = checkpoint(
        rules.withColumn("token", tokens).fillna({"token": _ANY_URL})
    )
    url_counts = url_tokens.groupBy("token").count()
    rule_counts = rule_tokens.groupBy("token").agg(count("*").alias("n_rules"))
    with_counts = rule_tokens.join(
        rule_counts.join(url_counts, "token", "left").fillna({"count": 0}), "token"
    )
    rarest_token = F.min(struct("count", "n_rules", "token"))["token"].alias("token")
    indexed = with_counts.groupBy("rule", "action").agg(rarest_token)
    return indexed.withColumns(
        {"is_site": col("rule").startswith(DOMAIN_ANCHOR), "regex": _rule_regex()}
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_urls(urls: DataFrame) -> DataFrame:
    url = coalesce("text", lit(""))
    host, path, query = (regexp_extract(url, _HOST_PATH_QUERY, n) for n in (1, 2, 3))
    parsed = urls.withColumns(
        {"host": _ascii_lower(host), "path": path, "query": query}
    )
    return parsed.withColumn("subject", concat("host", "path", "query"))


def _rule_regex() -> Column:
    """Convert the ``rule`` column to a regular expression."""

    def to_regex(pattern: Column) -> Column:
        escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
        with_separators = replace(escaped, lit("^"), lit(r"(?:\P{Alnum}|\A|\z)"))
        return replace(with_separators, lit("*"), lit(".*"))

    host, path = (regexp_extract("rule", r"(?s)\|\|([^/]*)(.*)", n) for n in (1, 2))
    site_regex = concat(
        lit(r"(?s)\A(?:[^/?]*\.)?"), to_regex(concat(_ascii_lower(host), path))
    )
    unanchored_regex = concat(lit("(?is)"), to_regex(col("rule")))
    return when(col("rule").startswith(DOMAIN_ANCHOR), site_regex).otherwise(
        unanchored_regex
    )
