"""URL filtering with an allow/block list, falling back to mined association rules.

Each URL is treated as a basket of tokens. FP-growth finds the itemsets that frequently occur with a
label. Those that meet the minimum confidence and are more confident than their subsets become rules
(Liu et al., "Integrating Classification and Association Rule Mining", 1998). An inverted index keys
each rule by its rarest token, so a rule is checked only against URLs that contain that token.

A URL template with n fixed tokens has 2 ** n frequent itemsets. These are never enumerated, because
an itemset is extended only with tokens that exclude some of its counterexamples. No other token can
raise the confidence of that rule or any longer one, so this pruning loses no rules.
"""

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spindlecast.llm.frames import workbench
from spindlecast.operators.joins import lookup_join
from spindlecast.workspace import materialize, with_row_ids

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

_RULES_SCHEMA = pa.schema(
    {
        "tokens": pa.list_(pa.string()),
        "verdict": pa.string(),
        "support": pa.float64(),
        "confidence": pa.float64(),
    }
)


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    labelled: DataFrame | None = None,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked.

    A rule ``(host, path, verdict)`` in ``listed_rules`` matches its host and subdomains by path
    prefix, and the longest match wins. Otherwise the most confident matching rule that
    :func:`mine_url_rules` finds in ``labelled`` applies; without labels, rules are mined from the
    URLs that the list matched. Ties resolve to block, and unmatched URLs are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed rule, or null), ``verdict``, and
    the ``tokens`` and ``confidence`` of the mined rule if one was applied.

    Each input row produces one output row, including duplicates and rows with a null id. URLs are
    never truncated. A URL that is null or lacks ``://`` has an empty host and path, and is allowed.
    Listed rules containing a null are ignored, as are other columns. Empty input gives no rows.
    """
    pages = pages.select("page_id", F.col("url").cast("string"))
    with workbench(pages.sparkSession) as keep_result:
        urls = materialize(
            _match_listed_rules(pages.select("url").distinct(), listed_rules)
        )
        rules = mine_url_rules(
            urls if labelled is None else labelled, min_support, min_confidence
        )
        unmatched_urls = urls.where("rule IS NULL").select(
            "url", url_tokens("url").alias("basket")
        )
        mined_matches = (
            _match_rules(unmatched_urls, materialize(rules))
            .groupBy("url")
            .agg(
                F.max(F.struct("confidence", "support", "verdict", "tokens")).alias(
                    "mined"
                )
            )
        )
        return keep_result(
            lookup_join(pages, urls.join(mined_matches, "url", "left"), ["url"]).select(
                "page_id",
                _extract_host("url").alias("host"),
                _extract_url_part("url", 2).alias("path"),
                "rule",
                F.coalesce("verdict", "mined.verdict", F.lit(ALLOW)).alias("verdict"),
                "mined.tokens",
                "mined.confidence",
            )
        )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine association rules from ``(url, verdict)`` rows, counting duplicates once.

    Returns ``tokens`` (rarest first), ``verdict``, ``support`` and ``confidence``. All tokens of
    every URL are used, and every rule that is more confident than its sub-rules is found.
    """
    examples = labelled.select("url", "verdict").where(
        F.col("verdict").isin(ALLOW, BLOCK)
    )
    baskets = (
        examples.distinct()
        .groupBy(url_tokens("url").alias("basket"), "verdict")
        .count()
    )
    baskets = with_row_ids(baskets, "basket_id")
    num_examples = baskets.agg(F.sum("count")).first()[0] or 1

    occurrences = baskets.withColumn("token", F.explode("basket")).drop("basket")
    frequent_tokens = occurrences.groupBy("token").agg(F.sum("count").alias("n"))
    frequent_tokens = frequent_tokens.where(F.col("n") / num_examples >= min_support)
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("n", "token")), asc=False
    )["token"]
    prefixes = (
        lookup_join(occurrences, frequent_tokens, ["token"], "inner")
        .groupBy("basket_id", "verdict", "count")
        .agg(tokens_by_frequency.alias("path"))
        .select("*", F.posexplode("path").alias("place", "token"))
        .groupBy("token", "verdict", F.slice("path", 1, F.col("place")).alias("prefix"))
        .agg(F.sum("count").alias("count"))
    )

    def mine_rules(pattern_base: pa.Table) -> pa.Table:
        return _mine_rules_for_token(
            pattern_base, num_examples, min_support, min_confidence
        )

    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    pattern_bases = prefixes.repartition(num_partitions, "token").groupBy("token")
    return _drop_redundant_rules(
        materialize(
            pattern_bases.applyInArrow(mine_rules, from_arrow_schema(_RULES_SCHEMA))
        )
    )


def url_tokens(url_col: str) -> Column:
    """Return a URL's distinct tokens, prefixed by URL component. Numbers are normalized to ``0``."""

    def tokenize(part: str, text: Column) -> Column:
        normalized = F.regexp_replace(F.lower(text), r"\d+", "0")
        tokens = F.regexp_extract_all(normalized, F.lit(r"\p{L}+|0"), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{part}:"), token))

    host = _extract_host(url_col)
    return F.array_distinct(
        F.concat(
            tokenize("tld", F.substring_index(host, ".", -1)),
            tokenize("host", F.regexp_extract(host, r"(?s)^(.*)\.", 1)),
            tokenize("path", _extract_url_part(url_col, 2)),
            tokenize("query", _extract_url_part(url_col, 3)),
        )
    )


def _extract_url_part(url_col: str, group_index: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url_col, F.lit("")), _URL_PARTS_PATTERN, group_index
    )


def _extract_host(url_col: str) -> Column:
    return F.translate(_extract_url_part(url_col, 1), ascii_uppercase, ascii_lowercase)


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its longest matching listed ``rule`` and ``verdict``, or nulls."""
    listed_rules = listed_rules.select("host", "path", "verdict").dropna()
    listed_rules = listed_rules.withColumn(
        "host", F.translate("host", ascii_uppercase, ascii_lowercase)
    )
    max_depth = listed_rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host_suffixes = (
        urls.select(
            "url",
            _extract_host("url").alias("full_host"),
            _extract_url_part("url", 2).alias("full_path"),
        )
        .withColumn("host", F.expr(f"explode(sequence(-1, -{max_depth}))"))
        .withColumn("host", F.expr("substring_index(full_host, '.', host)"))
    )
    rule = F.concat("host", "path").alias("rule")
    prefix_match = F.when(
        F.startswith("full_path", "path"), F.struct(F.length(rule), "verdict", rule)
    )
    longest_matches = (
        lookup_join(host_suffixes, listed_rules, ["host"])
        .groupBy("url")
        .agg(F.max(prefix_match).alias("best"))
    )
    return longest_matches.select("url", "best.rule", "best.verdict")


def _mine_rules_for_token(
    pattern_base: pa.Table, num_examples: int, min_support: float, min_confidence: float
) -> pa.Table:
    """Mine a token's conditional pattern base for the rules in which it is the rarest token."""

    def grow_rules(
        tokens: list[str],
        positives: Counter,
        negatives: Counter,
        best_confidence: float,
    ) -> Iterator[dict[str, object]]:
        num_positive = positives.total()
        num_negative = negatives.total()
        confidence = num_positive / (num_positive + num_negative)
        if confidence >= min_confidence and confidence > best_confidence:
            yield {
                "tokens": tokens,
                "support": num_positive / num_examples,
                "confidence": confidence,
            }
        best_confidence = max(best_confidence, confidence)
        negative_counts = _token_counts(negatives)
        candidates = {
            token
            for token, count in _token_counts(positives).items()
            if count / num_examples >= min_support
            and negative_counts[token] < num_negative
        }
        min_negative = sum(
            count for path, count in negatives.items() if candidates.issubset(path)
        )
        confidence_bound = num_positive / (num_positive + min_negative)
        if confidence_bound >= min_confidence and confidence_bound > best_confidence:
            for token in candidates:
                conditional_bases = _conditional_pattern_base(
                    positives, token, candidates
                ), _conditional_pattern_base(negatives, token, candidates)
                yield from grow_rules(
                    [*tokens, token], *conditional_bases, best_confidence
                )

    paths = {ALLOW: Counter(), BLOCK: Counter()}
    for row in pattern_base.to_pylist():
        paths[row["verdict"]][tuple(row["prefix"])] = row["count"]
    rules = [
        rule | {"verdict": verdict}
        for verdict, opposite in [(ALLOW, BLOCK), (BLOCK, ALLOW)]
        if paths[verdict] and paths[verdict].total() / num_examples >= min_support
        for rule in grow_rules(
            [pattern_base["token"][0].as_py()], paths[verdict], paths[opposite], 0
        )
    ]
    return pa.Table.from_pylist(rules, _RULES_SCHEMA)


def _token_counts(paths: Counter) -> Counter:
    counts = Counter()
    for path, count in paths.items():
        for token in path:
            counts[token] += count
    return counts


def _conditional_pattern_base(
    paths: Counter, token: str, candidates: set[str]
) -> Counter:
    """Count the prefix paths that precede ``token``, keeping only tokens in ``candidates``."""
    prefixes = Counter()
    for path, count in paths.items():
        if token in path:
            prefixes[
                tuple(t for t in path[: path.index(token)] if t in candidates)
            ] += count
    return prefixes


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``basket`` to the rules whose ``tokens`` are a subset of it, via an inverted index."""
    index = rules.withColumn("token", F.col("tokens")[0])
    probes = baskets.withColumn("token", F.explode("basket"))
    candidates = lookup_join(probes, index, ["token"], "inner")
    return candidates.where(F.size(F.array_except("tokens", "basket")) == 0)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules subsumed by a shorter rule with the same verdict and equal or higher confidence."""
    rule_baskets = rules.select(
        F.col("tokens").alias("basket"), F.struct("*").alias("rule")
    )
    redundant = _match_rules(rule_baskets, rules).where(
        "size(tokens) < size(basket) AND verdict = rule.verdict AND confidence >= rule.confidence"
    )
    return rules.join(redundant.select("rule.*"), ["tokens", "verdict"], "left_anti")
