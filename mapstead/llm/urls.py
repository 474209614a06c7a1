"""Allow or block URLs by the longest matching rule, using a trie of hosts and paths."""

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapstead.functions.batch import INT, arrow_batch_udf, arrow_struct_type
from mapstead.operators.skew import Lookup
from mapstead.settings import BROADCAST_BYTES

# (length, verdict, text). The greatest matching tuple takes precedence. "block" sorts after
# "allow", so it wins ties on length.
Rule = tuple[int, str, str]

# Trie nodes are dicts. Host labels are keyed as ".label" and path segments as "/segment" to avoid
# collisions. A node's rules are stored under _RULES, keyed by the path text after the last slash.
_RULES = ""

# Approximate ratio of a trie's memory usage to the size of the same rules stored as rows.
TRIE_EXPANSION = 6

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_trie(rules: Iterable[tuple[str, str, Rule]]) -> dict:
    """Build a trie from (host, path, rule), keyed by reversed host labels and then path segments."""
    root = {}
    for host, path, rule in rules:
        *segments, last_segment = path.split("/")
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(f".{label}", {})
        for segment in segments:
            node = node.setdefault(f"/{segment}", {})
        node_rules = node.setdefault(_RULES, {})
        node_rules[last_segment] = max(rule, node_rules.get(last_segment, rule))
    return root


def _host_nodes(trie: dict, host: str) -> Iterator[dict]:
    """Yield the trie nodes for a host and its parent domains."""
    node = trie
    for label in reversed(host.split(".")):
        if not (node := node.get(f".{label}")):
            return
        yield node


def _path_rules(node: dict, path: str) -> Iterator[Rule]:
    """Yield the rules under a host node whose path is a prefix of ``path``."""
    for segment in path.split("/"):
        if rules := node.get(_RULES):
            should_scan_rules = len(rules) <= len(segment)
            prefixes = (
                rules
                if should_scan_rules
                else (segment[:end] for end in range(len(segment) + 1))
            )
            yield from (
                rules[prefix]
                for prefix in prefixes
                if prefix in rules and segment.startswith(prefix)
            )
        if not (node := node.get(f"/{segment}")):
            return


def _match_in_trie(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    entries = ((host, path, tuple(rule)) for host, path, rule in rules_df.collect())
    trie = rules_df.sparkSession.sparkContext.broadcast(build_trie(entries))
    rule_type = arrow_struct_type(length=INT, verdict=pa.string(), rule=pa.string())

    @arrow_batch_udf(rule_type)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        get_nodes = cache(lambda host: list(_host_nodes(trie.value, host)))
        matches = (
            max(
                (rule for node in get_nodes(host) for rule in _path_rules(node, path)),
                default=None,
            )
            for host, path in zip(hosts.to_pylist(), paths.to_pylist())
        )
        return pa.array(matches, rule_type)

    return urls_df.withColumn("best", find_longest_match("host", "path"))


def _match_by_join(urls_df: DataFrame, rules: Lookup) -> DataFrame:
    """Match a rule set too large to broadcast by joining on each host and its parent domains.

    Produces the same matches as ``_match_in_trie``.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(
        labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), ".")
    )
    domains_df = (
        urls_df.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(domains))
    )
    matches_df = rules.join(
        domains_df, ["domain"], condition=F.col("path").startswith(F.col("prefix"))
    )
    best_match_df = matches_df.groupBy("host", "path").agg(F.max("best").alias("best"))
    return Lookup(best_match_df).join(urls_df, ["host", "path"], "left")


def classify_urls(
    pages_df: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id"
) -> DataFrame:
    """Classify each page's ``url`` with the verdict of the longest matching rule.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. Rule length is the
    combined length of host and path, and block wins ties. A rule without a path matches every path;
    one without a host or verdict is ignored. Rules are broadcast if their measured size allows, and
    joined otherwise.

    Returns ``key``, ``host`` (ASCII-lowercased), ``path``, and the matched ``rule`` and ``verdict``.
    Unmatched URLs get a null rule and the ``default`` verdict. A URL that is null or lacks ``://``
    has an empty host and path. All input rows are preserved, including duplicates and rows with a
    null key. Other columns are ignored.
    """

    def lowercase_ascii(column):
        return F.translate(column, _UPPER, _UPPER.lower())

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    urls_df = pages_df.select(
        F.col(key).alias("key"),
        lowercase_ascii(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    domain = lowercase_ascii("host")
    prefix = F.coalesce("path", F.lit(""))
    rule_text = F.concat(domain, prefix)
    rule_struct = F.struct(
        F.length(rule_text).alias("length"), "verdict", rule_text.alias("rule")
    )
    rules = Lookup(
        rules.where("host != '' AND verdict IS NOT NULL").select(
            domain.alias("domain"), prefix.alias("prefix"), rule_struct.alias("best")
        )
    )
    if TRIE_EXPANSION * rules.metrics["size"] <= BROADCAST_BYTES(pages_df.sparkSession):
        matched_df = _match_in_trie(urls_df, rules.rows)
    else:
        matched_df = _match_by_join(urls_df, rules)
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return matched_df.select(
        F.col("key").alias(key), "host", "path", "best.rule", verdict
    )
