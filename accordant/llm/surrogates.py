"""Format-preserving PII pseudonymization using only built-in Spark functions.

Each surrogate is derived from a keyed hash of the entity, so guesses cannot be verified without the secret.
Surrogates preserve the entity's kind, script and format, a name's gender, and a card's network with a valid check
digit.

The entity-to-surrogate mapping is one-to-one across the corpus, regardless of how a mention is formatted. No surrogate
equals a real address, number or secret in the corpus. Collisions are retried, and the format is relaxed only after
several attempts, which ensures termination even when a format's value space is exhausted.

Mentions are materialized in the shared directory, so it needs the same access restrictions as the documents.
"""

import hashlib
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accordant.dataflow.frames import compute_once, union_by_name
from accordant.dataflow.joins import Dimension, skew_aware_join
from accordant.dataflow.storage import spool
from accordant.errors import ConfigError
from accordant.functions.columns import text_array
from accordant.llm.documents import join_findings
from accordant.llm.names import NAME_STYLES, NameStyle
from accordant.llm.personal_data import (
    FAMILY_NAME,
    GIVEN_NAME,
    NUMBER_KINDS,
    find_mentions,
    mention_pattern,
)

_ATTEMPTS_PER_FORMAT = 4
# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsArabic}": "ابتجحدرزسشصطعفقكلمنهوي",
    r"\p{IsHan}": "山川木林水火土金日月天中文安平明华永",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}


def pseudonymize_pii(
    documents: DataFrame, secret: str, styles: Mapping[str, NameStyle] = NAME_STYLES
) -> DataFrame:
    """Replace PII and return each document's ``doc_id``, new ``text``, ``n_replaced`` and ``replacements``.

    Each replacement holds the ``start`` and ``stop`` offsets in the original text, the ``kind`` and the ``surrogate``.
    Texts without PII, including nulls, are returned unchanged.
    """
    mentions = spool(find_mentions(documents, styles))
    surrogates = assign_surrogates(
        mentions.select("kind", "identity").distinct(), secret, styles
    )
    start = F.col("start") + F.length("lead")
    span = [start.alias("start"), (start + F.length("value")).alias("stop")]
    replacement = F.struct(*span, "kind", _match_original_format().alias("surrogate"))
    edits = F.array_sort(
        F.collect_set(F.struct(replacement.alias("replacement"), "lead"))
    ).alias("edits")
    joined = join_findings(
        documents,
        skew_aware_join(mentions, surrogates, ["kind", "identity"])
        .groupBy("document")
        .agg(edits),
    )

    text = F.col("original.text")
    replacement_texts = F.transform(
        "edits", lambda edit: F.concat(edit.lead, edit.replacement.surrogate)
    )
    rewritten = _interleave(
        F.split(text, mention_pattern(text, styles)), replacement_texts
    )
    return joined.select(
        "document.doc_id",
        F.when(F.isnull("edits"), text).otherwise(rewritten).alias("text"),
        F.expr("bigint(coalesce(array_size(edits), 0)) AS n_replaced"),
        F.expr("coalesce(edits.replacement, array()) AS replacements"),
    )


def assign_surrogates(
    entities: DataFrame, secret: str, styles: Mapping[str, NameStyle] = NAME_STYLES
) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``identity``.

    On a collision, the smallest identity keeps the surrogate and the others are retried.
    """
    if not secret:
        raise ConfigError("Surrogates need a secret")
    key = hashlib.sha256(secret.encode()).hexdigest()
    pending = spool(entities)
    # Real names may be reused: their owners are pseudonymized too, and reserving them would exclude all common names.
    reserved = pending.filter(~F.col("kind").isin(GIVEN_NAME, FAMILY_NAME)).selectExpr(
        "kind", "identity AS surrogate"
    )
    assigned: list[DataFrame] = []
    for attempt in count():
        seed = F.sha2(
            F.concat_ws(":", F.lit(key), F.lit(attempt), "kind", "identity"), 384
        )
        generated = compute_once(pending, seed=seed).select(
            "kind", "identity", _generate_surrogate(attempt, styles).alias("surrogate")
        )
        candidates = Dimension(generated, ["kind", "surrogate"])
        if not candidates.row_count:
            return union_by_name([candidates.rows, *assigned])
        collisions = candidates.join_wide(
            union_by_name([reserved, *assigned]).select("kind", "surrogate"),
            "left_semi",
        )
        available = candidates.rows.filter("surrogate != identity").join(
            collisions, candidates.keys, "left_anti"
        )
        assigned.append(
            spool(
                available.groupBy(*candidates.keys).agg(
                    F.min("identity").alias("identity")
                )
            )
        )
        pending = candidates.rows.join(
            assigned[-1], ["kind", "identity"], "left_anti"
        ).drop("surrogate")


def _generate_surrogate(attempt: int, styles: Mapping[str, NameStyle]) -> Column:
    """Generate a surrogate for ``identity`` from ``seed``, widening the format each time its attempts run out."""
    extra_parts = attempt // _ATTEMPTS_PER_FORMAT
    kind, identity = F.col("kind"), F.col("identity")
    padded = F.concat(identity, F.lit("0" * extra_parts))
    email_prefix = F.concat(
        F.lit("a" * extra_parts), F.regexp_replace(identity, r"[^.]+$", "")
    )
    card_payload = F.concat(
        F.left(identity, F.lit(1)), _randomize_characters(F.substr(padded, F.lit(3)))
    )
    return (
        F.when(
            kind == "email",
            F.concat(
                _randomize_characters(email_prefix),
                F.substring_index(identity, ".", -1),
            ),
        )
        .when(kind == "card", _append_luhn_digit(card_payload))
        .when(kind == "ip_address", _generate_ip_address(identity, extra_parts))
        .when(
            kind.isin(GIVEN_NAME, FAMILY_NAME),
            _generate_name(identity, kind == GIVEN_NAME, 1 + extra_parts, styles),
        )
        .otherwise(_randomize_characters(padded))
    )


def _seeded_randint(upper_bound: Column | int, index: Column | int) -> Column:
    """Return an integer in ``[0, upper_bound)`` determined by ``seed`` and an index within the surrogate."""
    return F.pmod(F.xxhash64("seed", F.lit(index)), F.lit(upper_bound)).cast("int")


def _seeded_choice(choices: Sequence[str], index: Column | int) -> Column:
    return text_array(choices)[_seeded_randint(len(choices), index)]


def _randomize_characters(value: Column) -> Column:
    """Replace each digit with a random digit, and each letter with a random letter of the same script and case."""
    is_hexadecimal = value.rlike(r"^\p{XDigit}+$")

    def replace_character(character: Column, index: Column) -> Column:
        replacement = F.when(
            character.rlike("[a-fA-F]") & is_hexadecimal,
            _seeded_choice("abcdef", index),
        )
        for pattern, alphabet in _ALPHABETS.items():
            replacement = replacement.when(
                character.rlike(pattern), _seeded_choice(alphabet, index)
            )
        return _match_case(character, replacement.otherwise(character))

    return F.array_join(F.transform(F.split(value, ""), replace_character), "")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), to_luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _generate_ip_address(address: Column, fallback_level: int) -> Column:
    """Generate an IP address with the same octet widths, falling back to any octets, then to IPv6.

    IPv6 addresses come from the range reserved for documentation.
    """
    if fallback_level > 1:
        return F.concat_ws(
            ":",
            F.lit("2001:db8"),
            *[F.lower(F.hex(_seeded_randint(1 << 16, i))) for i in range(6)],
        )

    def replace_octet(octet: Column, index: Column) -> Column:
        start = F.lit([0, 10, 100])[F.length(octet) - 1]
        size = F.lit([10, 90, 156])[F.length(octet) - 1]
        return (
            _seeded_randint(256, index)
            if fallback_level
            else start + _seeded_randint(size, index)
        ).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _generate_name(
    name: Column, is_given: Column, num_parts: int, styles: Mapping[str, NameStyle]
) -> Column:
    """Generate a given name from the same list as ``name``, or a family name of the same script and gender."""

    def generate_family_name(style: NameStyle) -> Column:
        female, male = (
            _seeded_choice(style.family_endings[gender].split(), num_parts)
            for gender in ("female", "male")
        )
        stems = [
            _seeded_choice(style.family_stems.split(), i) for i in range(num_parts)
        ]
        return F.initcap(
            F.concat(
                *stems,
                F.when(name.rlike(f"(?:{style.female_ending})$"), female).otherwise(
                    male
                ),
            )
        )

    name_lists = [
        names.split()
        for style in styles.values()
        for names in style.given_names.values()
    ]
    given_cases = [
        F.when(
            is_given & name.isin(names),
            F.concat_ws("-", *[_seeded_choice(names, i) for i in range(num_parts)]),
        )
        for names in name_lists
    ]
    (_, default_style), *others = styles.items()
    family_cases = [
        F.when(name.rlike(rf"^\p{{Is{script}}}"), generate_family_name(style))
        for script, style in others
    ]
    return F.coalesce(*given_cases, *family_cases, generate_family_name(default_style))


def _match_original_format() -> Column:
    """Format ``surrogate`` with the separators and casing of the mention's original ``value``."""
    kind = F.col("kind")
    value = F.col("value")
    surrogate = F.col("surrogate")
    return (
        F.when(
            kind.isin(*NUMBER_KINDS),
            _interleave(F.split(value, r"\d"), F.split(surrogate, "")),
        )
        .when(
            kind == "email",
            F.array_join(
                F.zip_with(F.split(value, ""), F.split(surrogate, ""), _match_case), ""
            ),
        )
        .when(
            kind.isin(GIVEN_NAME, FAMILY_NAME) & (value == F.upper(value)),
            F.upper(surrogate),
        )
        .otherwise(surrogate)
    )


def _match_case(model: Column, character: Column) -> Column:
    return F.when(model != F.lower(model), F.upper(character)).otherwise(character)


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )
