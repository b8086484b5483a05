"""URL filtering with allowlists and blocklists of any size.

A rule matches its host and all subdomains, for paths that start with the rule's path. To avoid a
cross join, each URL is expanded into the few ``host suffix + path prefix`` candidates that a rule
could equal. Candidates are equi-joined to the rules on a four-byte SHA-256 prefix; the full digest
then confirms each match, and the longest matching rule takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.arguments import require_between
from peakwatch.sources.workspace import materialize

VERDICTS = ("allow", "block")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (or null) and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Ties in rule length go to the block rule, then
    to the longer host. A rule without a path matches every path; one without a host or with an
    unknown verdict raises ``ValueError``.

    The host is the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased.
    A null URL, or one without ``://``, has an empty host and path. Unmatched URLs get the
    ``default`` verdict. Each input row is returned exactly once, regardless of duplicate rows,
    duplicate rules or URL length, and empty input gives empty output. The four new columns
    overwrite existing columns of the same name.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    require_between(1, 32, prefix_bytes=prefix_bytes)
    url = F.coalesce("url", F.lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    ).drop("rule", "verdict")
    # Materialize so that adaptive query execution can split skewed keys in the final join.
    matched_rules = materialize(
        _match_rules(parsed.select("host", "path").distinct(), rules, prefix_bytes)
    )
    return (
        parsed.select("host", "path", F.struct("*").alias("row"))
        .join(matched_rules, ["host", "path"], "left")
        .select("row.*", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
    )


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return the highest-precedence rule for each (host, path) pair that has a match."""
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    label_counts, path_lengths = _collect_rule_lengths(rules)
    labels = F.split("host", r"\.")
    candidates = (
        urls.withColumn("n_labels", _explode_sizes_up_to(label_counts, F.size(labels)))
        .withColumn("n_chars", _explode_sizes_up_to(path_lengths, F.length("path")))
        .withColumn(
            "suffix", F.array_join(F.slice(labels, -F.col("n_labels"), "n_labels"), ".")
        )
        .select(
            "host",
            "path",
            _digest(F.col("suffix"), F.left("path", "n_chars")).alias("digest"),
        )
    )
    rule_text = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_text).alias("length"),
        "verdict",
        F.length("host"),
        rule_text.alias("rule"),
    )
    hashed_rules = rules.select(
        _digest(F.col("host"), F.col("path")).alias("rule_digest"),
        precedence.alias("precedence"),
    )
    prefix_matches = candidates.withColumn(
        "prefix", F.substring("digest", 1, prefix_bytes)
    ).join(
        hashed_rules.withColumn("prefix", F.substring("rule_digest", 1, prefix_bytes)),
        "prefix",
    )
    # Use startswith because Spark would push an equality into the join key, which must stay short.
    matches = prefix_matches.filter(F.startswith("digest", "rule_digest"))
    best_matches = matches.groupBy("host", "path").agg(
        F.max("precedence").alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Collect the rules' distinct host label counts and path lengths; only these can match."""
    is_valid = (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    label_counts, path_lengths, n_invalid = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.count("*") - F.count_if(is_valid),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} rules lack a host or a verdict among {VERDICTS}")
    return label_counts, path_lengths


def _explode_sizes_up_to(sizes: list[int], max_size: Column) -> Column:
    return F.explode(
        F.filter(F.lit(sizes).cast("array<int>"), lambda size: size <= max_size)
    )


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("?"), path), 256))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())
