"""Rule-based URL filtering, with an inverted index to avoid running every rule on every URL.

A rule is a row with a `pattern` and a `verdict`, "allow" or "block". Patterns are matched against
the lowercased host followed by the path and the query, using ad-block filter syntax:

- A leading `||` anchors at the host or at any of its parent domains.
- A leading or trailing `|` anchors at the start or the end.
- `*` matches any text.
- `^` matches the end, or any character other than a letter, a digit or one of `_.%-`.

Each rule is indexed by whichever of its literal tokens occurs in the fewest URLs. Joining on a
URL's tokens finds its candidate rules, and only those are evaluated as regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from postbag.operators.slices import lookup_join
from postbag.sources.scratch import materialize

# Added to every URL's tokens, so that rules without a literal token are still candidates.
_WILDCARD_TOKEN = ""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULE_PARTS_PATTERN = r"(?s)\A(\|{0,2})(.*?)(\|?)\z"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, best-matching `pattern` and `verdict`.

    The longest matching pattern wins, excluding anchors. Ties go to "block", then to the pattern
    that sorts last. If no rule matches, the pattern is null and the verdict is `default`.

    A URL that is null or has no `://` gets an empty host and path. Duplicate pages and null ids are
    preserved. Rules are deduplicated, and those with a null pattern or verdict are ignored.
    Other columns are not read, and an empty `pages_df` returns no rows.
    """
    host, path, query = (
        regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parsed_df = pages_df.select(
        "page_id", coalesce("url", lit("")).alias("url")
    ).select(
        "page_id",
        translate(host, _UPPER, _UPPER.lower()).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    # Materialize a unique row id, so that even duplicates of one page are spread across tasks.
    urls_df = materialize(parsed_df.withColumn("row", monotonically_increasing_id()))
    subject = concat("host", "path", "query")
    url_tokens = array_union(
        split(subject, "[^A-Za-z0-9]+"), array(lit(_WILDCARD_TOKEN))
    )
    tokens_df = urls_df.select(
        "row", subject.alias("subject"), explode(url_tokens).alias("token")
    )

    rule_index_df = materialize(index_rules(rules_df, tokens_df))
    best_matches_df = (
        lookup_join(tokens_df, rule_index_df, ["token"], spread_by="row")
        .filter(regexp_like("subject", "regex"))
        .groupBy("row")
        .agg(F.max(struct("length", "verdict", "pattern")).alias("rule"))
    )
    return urls_df.join(best_matches_df.hint("merge"), "row", "left").select(
        "page_id",
        "host",
        "path",
        "rule.pattern",
        coalesce("rule.verdict", lit(default)).alias("verdict"),
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Return each rule with its `regex`, `length` and least frequent `token` in `url_tokens_df`."""
    start, body, end = (
        regexp_extract("pattern", _RULE_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    # Skip tokens next to a wildcard or an unanchored end: they may match only part of a URL token.
    padded = concat(_wildcard_if_unanchored(start), body, _wildcard_if_unanchored(end))
    full_tokens = regexp_extract_all(
        padded, lit(r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"), 0
    )
    rule_tokens_df = (
        rules_df.select("pattern", "verdict")
        .dropna()
        .withColumn("token", explode(array_append(full_tokens, _WILDCARD_TOKEN)))
    )
    token_counts_df = url_tokens_df.groupBy("token").agg(count("*").alias("urls"))
    sort_key = struct(coalesce("urls", lit(0)), -length("token"), "token")
    return (
        rule_tokens_df.join(token_counts_df, "token", "left")
        .groupBy("pattern", "verdict")
        .agg(min_by("token", sort_key).alias("token"))
        .withColumns(
            {"regex": _build_rule_regex(start, body, end), "length": length(body)}
        )
    )


def _wildcard_if_unanchored(anchor: Column) -> Column:
    return when(anchor == "", "*").otherwise("")


def _build_rule_regex(start: Column, body: Column, end: Column) -> Column:
    escaped = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_separators = replace(escaped, lit("^"), lit(r"(?:[^\w.%-]|\z)"))
    return concat(
        lit("(?s)"),
        when(start == "||", r"\A(?:[^/?]*\.)?").when(start == "|", r"\A").otherwise(""),
        regexp_replace(with_separators, r"\*+", ".*"),
        when(end == "|", r"\z").otherwise(""),
    )
