"""Cluster free-text delivery failure messages by root cause."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    least,
    lit,
    log1p,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from postbag.functions.integers import floor_to_multiple
from postbag.operators.graphs import find_connected_groups
from postbag.operators.picks import first_per_key
from postbag.operators.slices import lookup_join, sliced_join
from postbag.session import get_shuffle_partitions
from postbag.sources.scratch import Scratch, row_count

# Parts that vary between occurrences of the same error: stack frames (indented lines), quoted
# values, and tokens that contain a digit or are joined by . : / @ (hosts, ids, paths, event types).
_STACK_FRAME_PATTERN = r"\R[ \t]+.*"
_QUOTED_PATTERN = r"""(?<!\w)(?:"[^"\n]*"|'[^'\n]*')"""
_PARAMETER_PATTERN = r"(?<!\S)(?=\S*(?:\d|\w[.:/@]+\w))\S+"
# The package prefix of an exception class. The class name is kept because it identifies the cause.
_PACKAGE_PATTERN = r"(?<![\w.])(?:\w+\.)++(?=\w*(?:Exception|Error)\b)"

_STOP_WORDS = (
    "a an the of to for from by on in at with and or is was are were be been has have had "
    "while when after before during near"
).split()

# Status codes that identify a single cause: bad credentials, payload too large, unsupported media
# type, rate limit. Servers use other codes, such as 400, 500 and 503, for many kinds of error.
_DIAGNOSTIC_STATUS_CODES = (401, 413, 415, 429)

_MIN_SIMILARITY = 0.55

# A weighted word is packed into one integer: its hash, with its weight in hundredths in the low bits.
_WEIGHT_RANGE = 2**12

_PAIRS_PER_SLICE = 2**16


def wording(message: Column) -> Column:
    """Normalize a message to a template of its distinct lowercase keywords, or "" if it has none."""
    text = regexp_replace(coalesce(message, lit("")), _PACKAGE_PATTERN, "")
    text = regexp_replace(
        text, f"{_STACK_FRAME_PATTERN}|{_QUOTED_PATTERN}|{_PARAMETER_PATTERN}", " "
    )
    words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
    return array_join(array_except(words, lit(_STOP_WORDS)), " ")


def cluster_failures_by_cause(failures: DataFrame) -> DataFrame:
    """Deduplicate failures and label each with a `cause` and its hash, `cause_id`.

    Messages are normalized to templates (see `wording`), and identical templates share a cause
    regardless of status code. Two templates are linked if their IDF-weighted Jaccard similarity
    reaches `_MIN_SIMILARITY`, or if most failures of both have the same diagnostic status code,
    such as 429. A cause is named after its most frequent template and that template's most
    frequent status code.

    The result is identical to an all-pairs comparison of the templates.
    """
    scratch = Scratch(failures.sparkSession)
    normalized = first_per_key(failures, ["failure_id"], ["failure_id"]).withColumn(
        "wording", wording(col("message"))
    )
    # Fall back to the status code for empty templates. Templates have no digits, so cannot collide.
    member = coalesce(nullif("wording", lit("")), concat_ws("", "status_code"))
    normalized = scratch.keep(normalized.withColumn("member", member))
    top_status = F.max(struct("count", "status_code")).alias("usual")
    templates = scratch.keep(
        normalized.groupBy("member", "wording", "status_code")
        .count()
        .groupBy("member", "wording")
        .agg(F.sum("count").alias("count"), top_status)
    )
    components = find_connected_groups(
        _link_similar_templates(templates, scratch).union(
            _link_by_status_code(templates)
        )
    )
    clustered = scratch.keep(templates.join(components, "member"))

    label = trim(concat_ws(" ", "usual.status_code", "wording"))
    cause_name = coalesce(nullif(label, lit("")), lit("(no message)"))
    cause_names = first_per_key(clustered, ["group"], [desc("count"), "member"]).select(
        "group", xxhash64(cause_name).alias("cause_id"), cause_name.alias("cause")
    )
    causes = sliced_join(clustered, cause_names, ["group"], spread_by="member")
    labelled = lookup_join(
        normalized,
        causes.select("member", "cause_id", "cause"),
        ["member"],
        spread_by="failure_id",
    )
    return labelled.select(*failures.columns, "cause_id", "cause")


def _link_by_status_code(templates: DataFrame) -> DataFrame:
    """Link each `member` to itself, and to its majority status code if that code is diagnostic."""
    code = col("usual.status_code")
    is_diagnostic = code.isin(*_DIAGNOSTIC_STATUS_CODES) & (
        2 * col("usual.count") > col("count")
    )
    links = array_compact(array("member", when(is_diagnostic, code.cast("string"))))
    return templates.select("member", explode(links).alias("link"))


def _link_similar_templates(templates: DataFrame, scratch: Scratch) -> DataFrame:
    """Return enough (`member`, `link`) edges to connect every pair of similar templates.

    Uses prefix filtering: the rarest word shared by two similar templates is in both prefixes, and
    their overlap is at most the smaller remaining weight from that word on. Only pairs that pass
    this bound are compared.
    """
    pairs = _build_candidate_pairs(
        scratch.keep(_build_prefix_index(_build_word_profiles(templates, scratch))),
        scratch,
    )

    def meets_threshold(shared_weight: Column) -> Column:
        union_weight = col("total") + col("their_total") - shared_weight
        return shared_weight >= _MIN_SIMILARITY * union_weight

    is_canonical_pair = ~col("stands_in") | (col("member") < col("link"))
    passes_bound = meets_threshold(least("rest", "their_rest"))
    shared_words = array_intersect("words", "theirs")
    is_similar = (get(shared_words, 0) == col("word")) & meets_threshold(
        _total_weight(shared_words)
    )
    return pairs.filter(passes_bound & is_canonical_pair & is_similar).select(
        "member", "link"
    )


def _build_word_profiles(templates: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `member`'s `total` weight and the `words` it shares with others, rarest first.

    Among members with the same shared words, the one with the lowest total weight is the
    representative (`stands_in`). Anything similar to one of them is at least as similar to the
    representative, so pairs without a representative add no connectivity.
    """
    hashes = transform(split("member", " "), lambda word: xxhash64(word))
    words = scratch.keep(templates.select("member", explode(hashes).alias("word")))
    idf = ceil(100 * log1p(row_count(templates) / count("*")))
    weights = words.groupBy("word").agg(idf.alias("weight"), count("*").alias("uses"))
    weighted_word = floor_to_multiple(col("word"), _WEIGHT_RANGE) + col("weight")
    shared_word = when(col("uses") > 1, struct("uses", weighted_word.alias("word")))
    words_by_rarity = sort_array(collect_list(shared_word))["word"]
    profiles = scratch.keep(
        sliced_join(words, weights, ["word"], spread_by="member")
        .groupBy("member")
        .agg(words_by_rarity.alias("words"), F.sum("weight").alias("total"))
    )
    min_weights = profiles.groupBy("words").agg(
        F.min(struct("total", "member")).alias("lightest")
    )
    representatives = min_weights.select(
        "lightest.member", lit(True).alias("stands_in")
    )
    return profiles.join(representatives, "member", "left").fillna({"stands_in": False})


def _build_prefix_index(profiles: DataFrame) -> DataFrame:
    """Explode profiles to one row per `word` whose suffix weight (`rest`) still allows a match."""
    # Sort descending for a running sum: Spark recomputes an unbounded-following frame for each row.
    suffix_window = Window.partitionBy("member").orderBy(desc("place"))
    return (
        profiles.select("*", posexplode("words").alias("place", "word"))
        .withColumn("rest", F.sum(pmod("word", lit(_WEIGHT_RANGE))).over(suffix_window))
        .filter(col("rest") >= _MIN_SIMILARITY * col("total"))
        .drop("place")
    )


def _build_candidate_pairs(prefixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Join each prefix row to every representative's row with the same `word`.

    The join is salted. A word's cost grows with its pairs rather than its rows, so the pair count
    determines its number of slices.
    """
    num_partitions = get_shuffle_partitions(prefixes.sparkSession)
    slices_needed = ceil(count("*") * count_if("stands_in") / _PAIRS_PER_SLICE)
    slice_counts = prefixes.groupBy("word").agg(
        least(slices_needed, lit(num_partitions)).alias("slices")
    )
    with_slice_counts = scratch.keep(
        sliced_join(prefixes, slice_counts, ["word"], spread_by="member")
    )
    salted = with_slice_counts.withColumn("slice", pmod(xxhash64("member"), "slices"))
    replicated = (
        with_slice_counts.filter("stands_in")
        .withColumn("slice", explode(sequence(lit(0), col("slices") - 1)))
        .select("word", "slice", "member", "words", "total", "rest")
        .toDF("word", "slice", "link", "theirs", "their_total", "their_rest")
    )
    # Set the partition count explicitly, or Spark would coalesce slices that are small in bytes.
    return salted.repartition(num_partitions, "word", "slice").join(
        replicated.hint("merge"), ["word", "slice"]
    )


def _total_weight(words: Column) -> Column:
    zero = lit(0).cast("bigint")
    weight_range = lit(_WEIGHT_RANGE)
    return aggregate(words, zero, lambda acc, word: acc + pmod(word, weight_range))
