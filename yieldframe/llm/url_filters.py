"""Allow or block URLs using the longest matching rule.

A rule is a single string of a host and a path prefix, such as ``example.org/news/``. It matches that host and all its
subdomains. A rule with no host matches every host, and a rule with no path matches every path. Rules are stored in a
trie keyed by reversed host labels followed by path segments, so lookup time depends on the length of the URL rather
than the number of rules.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.documents import select_and_cast
from yieldframe.operators.joins import lookup_join
from yieldframe.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULES = {"rule": "string", "verdict": "string"}
ADDRESSES = {"page_id": "bigint", "url": "string"}
# Broadcast size threshold for the rule trie, and the estimated overhead per trie edge, excluding its text.
TRIE_BYTES, STEP_BYTES = 128 << 20, 250


@dataclass
class RuleTrie:
    """A trie with integer node ids, rooted at 0. Edges (``steps``) are keyed by ``.label`` or ``segment/``.

    A rule's path may end mid-segment, so its last segment is stored in the node's ``endings`` rather than as an edge.
    ``lengths`` holds the prefix lengths to look up at each node.
    """

    steps: dict[tuple[int, str], int] = field(default_factory=dict)
    endings: dict[tuple[int, str], tuple[str, str]] = field(default_factory=dict)
    lengths: dict[int, set[int]] = field(default_factory=dict)

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, str]]) -> "RuleTrie":
        """Build a trie from distinct ``(host, path, verdict)`` rules."""
        trie = cls()
        for host, path, verdict in rules:
            (*segments, last_segment), node = path.split("/"), 0
            for edge in (
                *_reversed_host_labels(host),
                *(f"{segment}/" for segment in segments),
            ):
                node = trie.steps.setdefault((node, edge), len(trie.steps) + 1)
            trie.endings[node, last_segment] = host + path, verdict
            trie.lengths.setdefault(node, set()).add(len(last_segment))
        return trie

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the longest matching rule and its verdict, or None. Ties go to the rule with the longer host."""
        segments = path.split("/")
        matches = (
            rule
            for node in reversed(self._hosts(host))
            for rule in self._along(node, segments)
        )
        return max(matches, key=lambda rule: len(rule[0]), default=None)

    def _hosts(self, host: str) -> list[int]:
        nodes = [0]
        for label in _reversed_host_labels(host):
            if (node := self.steps.get((nodes[-1], label))) is None:
                break
            nodes.append(node)
        return nodes

    def _along(self, node: int, segments: list[str]) -> Iterator[tuple[str, str]]:
        for segment in segments:
            prefixes = (segment[:length] for length in self.lengths.get(node, ()))
            yield from (
                self.endings[node, prefix]
                for prefix in prefixes
                if (node, prefix) in self.endings
            )
            if (node := self.steps.get((node, f"{segment}/"))) is None:
                return


@dataclass(frozen=True)
class UrlFilter:
    """Applies allow/block rules to URLs, falling back to the ``default`` verdict when no rule matches.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. If ``bare_hosts`` is set, userinfo, port and trailing dot are stripped from the host so
    they cannot be used to bypass a rule.
    """

    default: str = ALLOW
    bare_hosts: bool = False

    def __post_init__(self) -> None:
        if self.default not in (ALLOW, BLOCK):
            raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}.")

    def judge(self, pages: DataFrame, rules: DataFrame) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, the matched ``rule`` (or null) and the ``verdict`` for each row.

        Duplicate rows and rows with a null id are preserved, and empty input returns no rows. URLs are never
        truncated; a URL that is null or lacks ``://`` gets an empty host and path. Ties between rules of equal length
        go to the longer host, and block takes precedence if a rule has both verdicts. Null and empty rules are dropped,
        and any verdict other than allow or block raises ``ValueError``. Extra columns are ignored regardless of name.

        ``pages`` is shuffled only if the rules are too large to broadcast.
        """
        parsed_rules_df = materialize(_parse_rules(rules))
        urls_df = self._split(select_and_cast(pages, ADDRESSES))
        n_edges = F.regexp_count("rule", F.lit("[./]")) + 2
        trie_bytes, has_invalid_verdict = parsed_rules_df.agg(
            F.sum(n_edges * STEP_BYTES + F.octet_length("rule")), F.max("unknown")
        ).first()
        if has_invalid_verdict:
            raise ValueError(f"Every rule's verdict must be {ALLOW!r} or {BLOCK!r}.")
        decisions_df = (
            _match_by_trie if (trie_bytes or 0) <= TRIE_BYTES else _match_by_joins
        )(urls_df, parsed_rules_df)
        verdict = F.coalesce("decision.verdict", F.lit(self.default)).alias("verdict")
        return decisions_df.select(*urls_df.columns, "decision.rule", verdict)

    def _split(self, pages: DataFrame) -> DataFrame:
        host, path = (
            F.regexp_extract(
                F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", group
            )
            for group in (1, 2)
        )
        if self.bare_hosts:
            host = F.regexp_replace(
                F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
            )
        return pages.select(
            "page_id", _ascii_lower(host).alias("host"), path.alias("path")
        )


def _reversed_host_labels(host: str) -> list[str]:
    return [f".{label}" for label in reversed(host.split("."))] if host else []


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _parse_rules(rules: DataFrame) -> DataFrame:
    """Split rules into ``rule_host`` and ``rule_path``, deduplicate them, and flag invalid verdicts in ``unknown``."""
    host = F.substring_index("rule", "/", 1)
    group_keys = _ascii_lower(host).alias("rule_host"), F.substr(
        "rule", F.length(host) + 1
    ).alias("rule_path")
    return (
        select_and_cast(rules, RULES)
        .filter(F.col("rule") != "")
        .groupBy(*group_keys)
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict"),
            F.bool_or(~F.col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)).alias(
                "unknown"
            ),
        )
        .withColumn("rule", F.concat("rule_host", "rule_path"))
    )


def _match_by_trie(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    trie = RuleTrie.of(rules.select("rule_host", "rule_path", "verdict").collect())
    trie_broadcast = addresses.sparkSession.sparkContext.broadcast(vars(trie))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            RuleTrie(**trie_broadcast.value).longest,
            hosts.to_pylist(),
            paths.to_pylist(),
        )
        return pa.array(
            [match or (None, None) for match in matches],
            pa.struct(dict.fromkeys(RULES, pa.string())),
        )

    return addresses.withColumn("decision", match_rules("host", "path"))


def _match_by_joins(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Perform the trie lookup as two joins: first on parent domains that have rules, then on path prefixes.

    Each URL is expanded only to the prefix lengths used by its domains' rules, which avoids comparing it to every rule.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(
        labels,
        lambda _, i: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -1 - i
        ),
    )
    domains_df = addresses.select(
        "host", "path", F.explode(F.array_append(domains, "")).alias("rule_host")
    )
    lengths_df = rules.select(
        "rule_host", F.length("rule_path").alias("length")
    ).distinct()
    prefixes_df = lookup_join(
        domains_df, lengths_df, ["rule_host"], "inner"
    ).withColumn("rule_path", F.left("path", "length"))
    matches_df = lookup_join(prefixes_df, rules, ["rule_host", "rule_path"], "inner")
    decision = F.max_by(
        F.struct(*RULES), F.struct(F.length("rule"), F.length("rule_host"))
    ).alias("decision")
    return lookup_join(
        addresses, matches_df.groupBy("host", "path").agg(decision), ["host", "path"]
    )
