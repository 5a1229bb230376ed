"""Detect personal data (PII) in text with regex patterns and name lists, using only built-in Spark functions.

A name is detected when it is introduced by a title or a known given name. All other mentions of its words in the
same document are then matched too, such as a family name on its own.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accordant.dataflow.frames import compute_once
from accordant.llm.documents import document_key
from accordant.llm.names import NAME_STYLES, TITLES, NameStyle


class PiiPattern(NamedTuple):
    """Regexes for one PII format: a preserved, non-identifying prefix (``lead``, e.g. a country code) and the value."""

    kind: str
    lead: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:=|:(?= ?["'])) ?["']?"""
)

# If several patterns match, the first takes precedence.
PII_PATTERNS = (
    PiiPattern(
        "email",
        "",
        r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,8}",
    ),
    PiiPattern("secret", _SECRET_NAME, r"""[^\s"']{6,}"""),
    PiiPattern("secret", r"(?:AKIA|ASIA|gh[opsu]_|sk-)", r"[A-Za-z0-9]{16,}+"),
    PiiPattern(
        "card",
        "",
        r"(?:\d{15,19}|[34]\d{12,13}|\d{4}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})",
    ),
    PiiPattern("national_id", "", r"\d{3}-\d\d-\d{4}"),
    PiiPattern("ip_address", "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    PiiPattern("phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"),
    PiiPattern(
        "phone",
        r"\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)[ .-]?",
        r"\(?\d(?:\)?[ .-]?\d){6,11}",
    ),
)
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"
NUMBER_KINDS = ("card", "national_id", "phone")

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{M}\p{N}])"
_ANY_PII_PATTERN = "|".join(pattern.lead + pattern.value for pattern in PII_PATTERNS)
_TITLE = f"(?:{'|'.join(TITLES.split())})"
_NAME_WORD = r"\p{Lu}[\p{L}\p{M}]++"
_NEXT_NAME = rf"(?: \p{{Lu}}\.){{0,2}} (?:\p{{Lu}}['’])?{_NAME_WORD}(?:-{_NAME_WORD})?"


def find_mentions(
    documents: DataFrame, styles: Mapping[str, NameStyle] = NAME_STYLES
) -> DataFrame:
    """Return one row per PII mention: ``document``, ``start``, ``kind``, ``lead``, ``value`` and ``identity``.

    ``start`` is a zero-based code point offset. ``identity`` is the normalised value, shared by all formats of the
    same entity. Each word of a name is a separate mention.
    """
    prefilter_pattern = (
        f"{_START}(?:{_ANY_PII_PATTERN}|{_name_introduction_pattern(styles)}){_END}"
    )
    df = documents.filter(F.col("text").rlike(prefilter_pattern)).select(
        document_key(), "text"
    )
    df = compute_once(df, pattern=mention_pattern(F.col("text"), styles))
    match_gap_pairs = "arrays_zip(regexp_extract_all(text, pattern, 0), transform(split(text, pattern), gap -> length(gap)))"
    matches = df.selectExpr("document", f"posexplode({match_gap_pairs})")
    matches = (
        matches.selectExpr("document", "pos", "col.`0` AS mention", "col.`1` AS gap")
        .dropna()
        .distinct()
    )

    mention = F.col("mention")
    is_given_name = F.initcap(mention).isin(_given_names(styles))
    pattern_cases = [
        F.when(
            mention.rlike(f"^{pattern.lead}{pattern.value}$"),
            F.array(
                F.lit(pattern.kind),
                F.regexp_extract(mention, f"^({pattern.lead}){pattern.value}$", 1),
            ),
        )
        for pattern in PII_PATTERNS
    ]
    name_fallback = F.array(
        F.when(is_given_name, GIVEN_NAME).otherwise(FAMILY_NAME), F.lit("")
    )
    end_offset = F.sum(F.col("gap") + F.length(mention)).over(
        Window.partitionBy("document").orderBy("pos")
    )
    classified = compute_once(
        matches.withColumn("start", end_offset - F.length(mention)),
        shape=F.coalesce(*pattern_cases, name_fallback),
    )
    output_exprs = [
        "shape[0] AS kind",
        "shape[1] AS lead",
        "substr(mention, length(shape[1]) + 1) AS value",
    ]

    kind, value = F.col("kind"), F.col("value")
    identity = (
        F.when(kind.isin(*NUMBER_KINDS), F.regexp_replace(value, r"\D", ""))
        .when(kind.isin(GIVEN_NAME, FAMILY_NAME), F.initcap(value))
        .when(kind == "email", F.lower(value))
        .otherwise(value)
    )
    return classified.selectExpr("document", "start", *output_exprs).withColumn(
        "identity", identity
    )


def mention_pattern(
    text: Column, styles: Mapping[str, NameStyle] = NAME_STYLES
) -> Column:
    """Build a per-row regex that matches the fixed PII patterns and any names introduced in ``text``."""
    name_matches = F.regexp_extract_all(
        text, F.lit(f"{_START}{_name_introduction_pattern(styles)}{_END}"), 0
    )
    name_words = F.regexp_extract_all(
        F.array_join(name_matches, " "),
        F.lit(f"{_START}(?!{_TITLE}{_END}){_NAME_WORD}"),
        0,
    )
    names_pattern = F.array_join(
        F.array_prepend(F.array_distinct(name_words), "(?!)"), "|"
    )
    return F.concat(
        F.lit(rf"{_START}(?:{_ANY_PII_PATTERN}|(?=\p{{Lu}})(?iu:"),
        names_pattern,
        F.lit(f")){_END}"),
    )


def _given_names(styles: Mapping[str, NameStyle]) -> list[str]:
    return [
        name
        for style in styles.values()
        for names in style.given_names.values()
        for name in names.split()
    ]


def _name_introduction_pattern(styles: Mapping[str, NameStyle]) -> str:
    given_name = f"(?:{'|'.join(_given_names(styles))}){_END}"
    return rf"(?=\p{{Lu}})(?:{_TITLE}\.?(?:{_NEXT_NAME}){{1,2}}|{given_name}(?:[ -]{given_name})?(?:{_NEXT_NAME})?)"
