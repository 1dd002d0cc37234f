"""Match URLs against allowlists and blocklists of any size, using only DataFrame operations.

Each URL is expanded into the ``<host suffix><path prefix>`` expressions that a rule could match.
Expressions are equi-joined to rules on a prefix of their SHA-256 digests. Candidate matches are then
verified against the full digest, and the longest matching rule takes precedence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.columns import ascii_lower, text_or_empty
from stockflow.operators.joins import splittable_join
from stockflow.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules. Read large lists from files instead."""
    rule_array = F.array(*[F.array(*map(F.lit, rule)) for rule in rules]).cast(
        "array<array<string>>"
    )
    fields = [
        F.col("rule")[i].alias(name)
        for i, name in enumerate(["verdict", "host", "path"])
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(rule_array).alias("rule"))
        .select(fields)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each row of ``pages(page_id, url)``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path extends from there to ``?`` or ``#``. A row of ``rules(verdict, host, path)`` matches its
    host and all subdomains if the URL path starts with the rule path, which must be empty or start
    with ``/``. The longest rule takes precedence, with ties going to block rules and then to the
    longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as
    empty, and a rule without a host or verdict never matches. Duplicate pages are preserved and
    rules are deduplicated. URLs may be any length, other columns are ignored, and empty input
    returns no rows.
    """
    rule_index = materialize(_index_rules(rules, prefix_bytes))
    # Safe to collect: the size of each list is at most twice the length of the longest rule.
    host_depths, path_specs = rule_index.agg(
        F.collect_set("depth"), F.collect_set("cut")
    ).first()

    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", ascii_lower(host).alias("host"), path.alias("path"))
    # Truncate to the longest host suffix and path prefix any rule checks, so equivalent URLs share one lookup.
    host_suffix = F.substring_index("host", ".", -max(host_depths, default=0))
    urls = urls.withColumns(
        {
            "site": host_suffix,
            "folder": F.substring("path", 1, max(path_specs, default=[0])[0]),
        }
    )

    expressions = _expand_url_expressions(
        urls.select("site", "folder").distinct(), host_depths, path_specs
    )
    digest = _sha256(F.col("expression"))
    candidates = expressions.withColumn(
        "prefix", F.substring(digest, 1, prefix_bytes)
    ).join(rule_index, "prefix")
    best_matches = (
        candidates.filter(digest == F.col("digest"))
        .groupBy("site", "folder")
        .agg(F.max("precedence").alias("best"))
    )
    verdicts = materialize(
        best_matches.select("site", "folder", "best.rule", "best.verdict")
    )

    joined = splittable_join(urls, verdicts, ["site", "folder"], "left")
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def _sha256(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _index_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Build a lookup table of each rule's digest, precedence, host label count and path length."""
    host = ascii_lower(F.col("host"))
    path = text_or_empty("path")
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    precedence = [
        F.length(rule),
        verdict == BLOCK,
        F.length(host),
        rule.alias("rule"),
        verdict,
    ]
    return (
        rules.filter((host != "") & verdict.isNotNull())
        .select(
            F.substring(_sha256(rule), 1, prefix_bytes).alias("prefix"),
            _sha256(rule).alias("digest"),
            F.struct(precedence).alias("precedence"),
            F.size(F.split(host, r"\.")).alias("depth"),
            F.struct(
                F.length(path).alias("length"), path.endswith("/").alias("at_slash")
            ).alias("cut"),
        )
        .distinct()
    )


def _expand_url_expressions(
    url_keys: DataFrame, host_depths: list[int], path_specs: list[tuple[int, bool]]
) -> DataFrame:
    """Explode each ``(site, folder)`` into every host-suffix and path-prefix ``expression`` a rule could match."""
    path = F.col("folder")
    suffixes = [F.substring_index("site", ".", -depth) for depth in host_depths]
    prefixes = [
        F.when(
            F.substring(path, length, 1) == "/" if ends_with_slash else F.lit(True),
            F.substring(path, 1, length),
        )
        for length, ends_with_slash in path_specs
    ]
    for name, parts in (("suffix", suffixes), ("start", prefixes)):
        distinct_parts = F.array_distinct(
            F.array_compact(F.array(*parts).cast("array<string>"))
        )
        url_keys = url_keys.withColumn(name, F.explode(distinct_parts))
    return url_keys.select(
        "site", "folder", F.concat("suffix", "start").alias("expression")
    )
