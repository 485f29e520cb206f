"""Licence detection by matching digests of canonicalised text.

Canonicalisation follows the SPDX matching guidelines: it ignores case, punctuation, list markers,
copyright notices, spelling variants and the holder's name in a disclaimer. Text that differs in
any other way is treated as a different licence.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions.expressions import literal
from acctlens.llm.columns import column, text_or_empty
from acctlens.llm.license_digests import FULL_TEXT_DIGESTS
from acctlens.llm.license_wordings import (
    HOLDER_DELIMITERS,
    EQUIVALENT_PHRASES,
    EQUIVALENT_WORDS,
    iter_wordings,
)
from acctlens.plans.skew import lookup_join

# Match scopes from widest to narrowest. Wider matches take precedence.
_SCOPES = ("text", "paragraph", "line")

# Require a symbol, year or placeholder after "copyright", since wrapped lines of licence text can
# also start with that word.
_COPYRIGHT_SIGN = r"(copyright\W*?(\(c\)|©|\d|[<\[{])|©|\(c\)\s*\d{4})"
# Phrases that start the licence terms, even with no punctuation after the holder's name.
_TERMS = (
    r"\b(all rights reserved|spdx-license-identifier|permission (is|to)|redistribution and"
    r"|(not\s+)?(licen[sc]ed|released|distributed) under|everyone is permitted"
    r"|this (work|project|software|program|source code form) is)\b"
)
# A period does not end the notice if it follows an initial or title, or if the name continues.
_INITIAL_OR_TITLE = r"[^\p{L}\p{N}](\p{L}|dr|mrs?|ms|prof|st)"
_NAME_CONTINUATION = r"(and|et al|inc|ltd|llc|co|corp|gmbh|kg|jr|sr)\b|&|\S*?(@|://|www\.)|\([^()]*\)\W*$"
_NOTICE_END = (
    rf"((?<!{_INITIAL_OR_TITLE})\.|[;!?])\s++(?!{_NAME_CONTINUATION})|(?={_TERMS})|$"
)
_COPYRIGHT = rf"{_COPYRIGHT_SIGN}\P{{L}}*+.*?({_NOTICE_END})"
_ORDINAL = r"(\d{1,2}|[a-z]|[ivx]{2,4})"
_LINE_START = rf"^[^\p{{L}}\p{{N}}©]*?(({_COPYRIGHT})++|{_ORDINAL}[.)]\s)"
# Strip parenthesised list markers everywhere, since wrapping can move any to the start of a line.
_IGNORED = rf"{_LINE_START}|\({_ORDINAL}\)(?!\S)"
# Wrapping can also push a section or version number to a new line, where it mimics a list marker.
_WRAPPED_REFERENCE = r"(sections?|version)\h*\R[^\p{L}\p{N}\v]*(?=\d)"
_WORD = r"[\p{L}\p{N}]+|&"
_RESERVATION = "all rights reserved"
_RESERVED = "LicenseRef-All-Rights-Reserved"
_HOLDER = ".{1,80}?"


def _canonical_lines(text: Column) -> Column:
    """Split text into lines of canonical words separated by single spaces."""
    spellings = F.create_map(
        *(F.lit(word) for pair in EQUIVALENT_WORDS.items() for word in pair)
    )

    def normalize_word(word: Column) -> Column:
        return F.when(word.isin(*EQUIVALENT_WORDS), spellings[word]).otherwise(word)

    def normalize_line(line: Column) -> Column:
        stripped = F.regexp_replace(line, _IGNORED, "")
        return F.concat_ws(
            " ",
            F.transform(
                F.regexp_extract_all(stripped, F.lit(_WORD), 0), normalize_word
            ),
        )

    unwrapped = F.regexp_replace(F.lower(text), _WRAPPED_REFERENCE, "$1 ")
    return F.transform(F.split(unwrapped, r"\R"), normalize_line)


def _digest(text: Column) -> Column:
    """Return the SHA-256 of canonical text, ignoring "all rights reserved" if more text follows."""
    for phrase, replacement in {f"{_RESERVATION} ": "", **EQUIVALENT_PHRASES}.items():
        text = F.replace(text, F.lit(phrase), F.lit(replacement))
    for prefix, suffix in HOLDER_DELIMITERS:
        text = F.regexp_replace(
            text, f"{prefix} {_HOLDER} {suffix}", f"{prefix} {suffix}"
        )
    return F.sha2(text, 256)


def _join_lines(lines: Column) -> Column:
    return F.concat_ws(" ", F.array_remove(lines, ""))


def canonical_digest(text: Column) -> Column:
    return _digest(_join_lines(_canonical_lines(text)))


def digest_licenses(texts: DataFrame) -> DataFrame:
    """Map ``(license, text)`` rows to ``(license, digest)``.

    Rows with a null licence or empty canonical text are dropped.
    """
    digests = texts.select(
        "license", canonical_digest(text_or_empty("text")).alias("digest")
    )
    return digests.dropna().where(F.col("digest") != canonical_digest(F.lit("")))


def load_known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license, digest)`` for the full texts and standard notices of common licences."""

    def create_inline_table(
        rows: Iterable[tuple[str, str]], value_col: str
    ) -> DataFrame:
        values_sql = ", ".join(
            f"({literal(name)}, {literal(value)})" for name, value in rows
        )
        return spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS known(license, {value_col})"
        )

    precomputed = (
        (name, digest)
        for name, variants in FULL_TEXT_DIGESTS.items()
        for digest in variants
    )
    return digest_licenses(create_inline_table(iter_wordings(), "text")).union(
        create_inline_table(precomputed, "digest")
    )


def _parts(lines: Column) -> Column:
    """Return a ``(scope, wording)`` struct for each distinct paragraph and line.

    ``scope`` is an index into ``_SCOPES``.
    """

    def tag_with_scope(scope: str, segments: Column) -> Column:
        scope_index = F.lit(_SCOPES.index(scope)).alias("scope")
        distinct = F.array_distinct(F.array_remove(segments, ""))
        return F.transform(
            distinct, lambda segment: F.struct(scope_index, segment.alias("wording"))
        )

    blocks = F.split(F.concat_ws("\n", lines), "\n\n")
    paragraphs = F.transform(blocks, lambda block: _join_lines(F.split(block, "\n")))
    candidate_paragraphs = F.when(F.array_contains(lines, ""), paragraphs).otherwise(
        F.array(F.lit(""))
    )
    return F.concat(
        tag_with_scope("paragraph", candidate_paragraphs), tag_with_scope("line", lines)
    )


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect licences and return ``(doc_id, digest, license, scope, licenses)`` per document.

    ``digest`` is the hash of the full canonical text. It is looked up in ``known_licenses`` (see
    ``digest_licenses``), as is the digest of each paragraph and line, to detect embedded notices.
    ``licenses`` lists all matches. ``license`` is the match with the widest ``scope``, with ties
    broken by name, or null if nothing matches. "All rights reserved" ranks below any other
    licence, since many copyright notices end with it.

    Null and empty texts match nothing. Rows are deduplicated by id and digest, with null treated
    as a regular id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    known_licenses = (
        load_known_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    known_digests = known_licenses.selectExpr("digest AS sought", "license").distinct()
    lines = docs.select(
        column(id_col).alias("doc_id"),
        _canonical_lines(text_or_empty(text_col)).alias("lines"),
    )
    full_text_entry = F.struct(
        F.lit(0).alias("scope"), F.lit(None).cast("string").alias("wording")
    )
    segments = lines.withColumn("digest", _digest(_join_lines(F.col("lines")))).select(
        "doc_id",
        "digest",
        F.inline(F.array_prepend(_parts(F.col("lines")), full_text_entry)),
    )
    candidates = segments.withColumn(
        "sought", F.coalesce(_digest(F.col("wording")), "digest")
    )
    matches = lookup_join(
        candidates.drop("wording"), known_digests, ["sought"], "left", costly=True
    )

    rank = F.struct((F.col("license") == _RESERVED).alias("yields"), "scope", "license")
    best_match = F.min(F.when(F.col("license").isNotNull(), rank))
    return (
        matches.where("scope = 0 OR license IS NOT NULL")
        .groupBy("doc_id", "digest")
        .agg(
            best_match["license"].alias("license"),
            F.get(F.lit(list(_SCOPES)), best_match["scope"]).alias("scope"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
