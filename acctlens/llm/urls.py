"""Rule-based URL filtering, with character language models as a fallback.

One variable-order Markov model is trained on URLs allowed by the rules or labelled examples, and
another on blocked URLs. A URL's score is the per-character log-likelihood ratio of block to allow.
The models are stored as DataFrames, so they can scale with the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions.expressions import exprs
from acctlens.learning.calibration import Calibration
from acctlens.llm.columns import column, lower_ascii, text_or_empty
from acctlens.plans.scratch import materialize
from acctlens.plans.skew import Salting, lookup_join

VERDICTS = ("allow", "block")

# Sentinel characters that pad the start of a URL and mark its end.
_START, _END = "char(2)", "char(3)"
# Base probability of a character when no counts are available.
_UNIFORM_PROBABILITY = 1 / 256
_HOLDOUT_MODULUS = 5
# Keeps the calibration finite when the holdout scores of each verdict have zero variance.
_MIN_VARIANCE = 1e-6


class Rule(NamedTuple):
    """Matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host and the path, excluding any query or fragment.

    Parsing starts after the first ``://``. Both are empty if the URL has no ``://``.
    """
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return lower_ascii(host), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return ``(rule, verdict)`` for the longest matching rule, breaking ties by rule order."""
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ValueError(f"a rule's verdict is one of {VERDICTS}")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _explode_ngrams(urls: DataFrame, order: int, *passthrough_cols: str) -> DataFrame:
    """Explode ``url`` into n-grams of length ``order + 1``, one per character and end marker."""
    padded = f"repeat({_START}, {order}) || url || {_END}"
    ngrams = f"regexp_extract_all({padded}, '(?s)(?=(.{{{order + 1}}})).', 1)"
    return urls.selectExpr(*passthrough_cols, f"explode({ngrams}) AS gram")


def _with_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Emit one row per n-gram ``suffix``. Its ``context`` is all but its last character."""
    suffixes = ", ".join(f"right(gram, {length + 1})" for length in range(order + 1))
    return ngrams.selectExpr(
        "*", f"posexplode(array({suffixes})) AS (depth, suffix)"
    ).selectExpr("*", "left(suffix, depth) AS context")


def _witten_bell_expr(verdict: str) -> str:
    """Build SQL for Witten-Bell smoothing over increasingly long contexts, skipping unseen ones."""
    count, total, distinct = (
        f"level.{verdict}_{stat}" for stat in ("seen", "total", "kinds")
    )
    smoothed = f"(coalesce({count}, 0) + {distinct} * p) / ({total} + {distinct})"
    return f"aggregate(levels, {_UNIFORM_PROBABILITY}D, (p, level) -> IF({total} > 0, {smoothed}, p))"


def _join_skewed_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join a lookup table that grows with the corpus, salting hot keys such as ``https://``."""
    return Salting.of(df, [key]).join(df, lookup)


@dataclass(frozen=True)
class MarkovModels:
    """Per-verdict suffix counts, plus total and distinct continuation counts for each context."""

    order: int
    suffixes: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame, order: int) -> "MarkovModels":
        """Fit both models by counting the character n-grams in ``(url, verdict)`` rows."""
        count_cols = [f"{verdict}_seen" for verdict in VERDICTS]
        ngrams = _explode_ngrams(labelled, order, "verdict").groupBy("gram")
        counts = ngrams.agg(
            *exprs(*(f"count_if(verdict = '{v}') AS {v}_seen" for v in VERDICTS))
        )
        suffixes = materialize(
            _with_suffixes(counts, order)
            .groupBy("context", "suffix")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
        )
        contexts = suffixes.groupBy("context").agg(
            *exprs(
                *(f"sum({verdict}_seen) AS {verdict}_total" for verdict in VERDICTS)
            ),
            *exprs(
                *(
                    f"count_if({verdict}_seen > 0) AS {verdict}_kinds"
                    for verdict in VERDICTS
                )
            ),
        )
        return cls(order, suffixes.drop("context"), materialize(contexts))

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        levels = lookup_keys = _with_suffixes(ngrams, self.order)
        for key, table in (("suffix", self.suffixes), ("context", self.contexts)):
            levels = Salting.of(lookup_keys, [key]).join(levels, table, "left")
        level = F.struct(
            "depth", *self.suffixes.columns[1:], *self.contexts.columns[1:]
        )
        by_ngram = levels.groupBy("gram").agg(
            F.sort_array(F.collect_list(level)).alias("levels")
        )
        # Use fixed-point terms so the score does not depend on summation order.
        ratio = f"ln({_witten_bell_expr('block')} / {_witten_bell_expr('allow')})"
        return by_ngram.selectExpr("gram", f"bigint(1e9 * {ratio}) AS nano_ratio")

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Add each ``url``'s per-character block-to-allow log-likelihood ratio as ``log_ratio``.

        Each distinct n-gram is looked up once, regardless of how many URLs contain it.
        """
        keyed = materialize(urls.withColumn("url_key", F.monotonically_increasing_id()))
        ngrams = _explode_ngrams(keyed, self.order, "url_key")
        ratios = materialize(
            self._gram_ratios(materialize(ngrams.select("gram").distinct()))
        )
        scores = (
            _join_skewed_lookup(ngrams, ratios, "gram")
            .groupBy("url_key")
            .agg(F.expr("sum(nano_ratio) / 1e9 / count(*) AS log_ratio"))
        )
        return keyed.join(scores, "url_key").drop("url_key")


def _calibrate(holdout: DataFrame) -> Calibration:
    """Calibrate scores to block log-odds, assuming normal scores per verdict with equal variance.

    Fall back to the identity calibration if the holdout set cannot separate the verdicts.
    """
    moments = exprs(
        "count(*) AS rows", "avg(log_ratio) AS mean", "var_pop(log_ratio) AS variance"
    )
    stats = {
        row.verdict: row for row in holdout.groupBy("verdict").agg(*moments).collect()
    }
    allow, block = map(stats.get, VERDICTS)
    if not (allow and block and block.mean > allow.mean):
        return Calibration()
    pooled = (allow.rows * allow.variance + block.rows * block.variance) / (
        allow.rows + block.rows
    )
    slope = (block.mean - allow.mean) / max(pooled, _MIN_VARIANCE)
    return Calibration(
        slope, log(block.rows / allow.rows) - slope * (allow.mean + block.mean) / 2
    )


def _merge_labelled_examples(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """Merge in the examples and deduplicate to one ``(url, verdict)`` row per URL.

    Rules take precedence over examples. Conflicting examples resolve to block.
    """
    valid = examples.where(F.col("url").isNotNull() & F.col("verdict").isin(*VERDICTS))
    return (
        urls.unionByName(
            valid.selectExpr("url", "verdict AS example"), allowMissingColumns=True
        )
        .groupBy("url")
        .agg(F.expr("coalesce(max(verdict), max(example)) AS verdict"))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 7,
    threshold: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, log_ratio, block_probability)`` for each row.

    The verdict comes from ``match_longest_rule``. If no rule matches, a URL is blocked when its
    probability exceeds ``threshold``. The models use up to ``order`` characters of context. Each
    distinct URL that matches a rule is used once, with an 80/20 split between training and
    calibration. ``examples`` adds any number of ``(url, verdict)`` rows, which are split the same
    way but never set a verdict directly. Examples with a null URL or a verdict other than allow or
    block are ignored.

    A null URL is treated as empty and classified by the models like any other unmatched URL. The
    models block nothing unless the training data contains both allowed and blocked URLs. Null ids
    and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    url = text_or_empty(url_col)
    host, path = parse_host_and_path(url)
    parsed = pages.select(
        column(id_col).alias("page_id"),
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
    )
    match = match_longest_rule(F.col("host"), F.col("path"), rules)
    with_rules = materialize(
        parsed.withColumns({"rule": match["rule"], "verdict": match["verdict"]})
    )

    urls = with_rules.select("url", "verdict")
    urls = materialize(
        urls.distinct()
        if examples is None
        else _merge_labelled_examples(urls, examples)
    )
    is_holdout = f"pmod(xxhash64(url), {_HOLDOUT_MODULUS}) = 0"
    train_urls = urls.where(f"verdict IS NOT NULL AND NOT {is_holdout}")
    has_both_classes = train_urls.select("verdict").distinct().count() == len(VERDICTS)
    models = MarkovModels.fit(train_urls.where(F.lit(has_both_classes)), order)
    scored = materialize(models.log_ratios(urls))
    calibration = _calibrate(scored.where(f"verdict IS NOT NULL AND {is_holdout}"))

    probability = calibration.probability(F.col("log_ratio"))
    prediction = F.when(probability > threshold, "block").otherwise("allow")
    return _join_skewed_lookup(with_rules, scored.drop("verdict"), "url").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", prediction).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def drop_blocked(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", **options
) -> DataFrame:
    """Keep the rows that ``classify_urls`` allows with these ``options``, preserving all columns."""
    keyed = pages.select(
        text_or_empty(url_col).alias("url"), F.struct("*").alias("row")
    )
    classified = classify_urls(keyed, rules, id_col="url", **options)
    blocked = (
        classified.where("verdict = 'block'").selectExpr("page_id AS url").distinct()
    )
    return lookup_join(keyed, blocked, ["url"], "left_anti", costly=True).select(
        "row.*"
    )
