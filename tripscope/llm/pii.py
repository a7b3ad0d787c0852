"""PII pseudonymization with keyed surrogates, using only Spark expressions and joins.

Each entity maps to one surrogate across the corpus regardless of formatting, and distinct entities
map to distinct surrogates. Surrogates preserve the type, script and format of the original: given
names keep their gender, surnames keep any gendered suffix, and check digits are valid.
"""

import hashlib
import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    repeat,
    reverse,
    row_number,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tripscope.llm import entities
from tripscope.llm.frames import (
    document_key,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tripscope.scaling.joins import size_aware_join
from tripscope.scaling.lineage import checkpoint, checkpoint_with_count
from tripscope.scaling.tasks import evaluate_once


def _char_range(first: str, count: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(count))


# Maps each regex character class to its pool of replacement characters.
_PHONETIC_CHAR_CLASSES = {
    r"\d": string.digits,
    "[A-Z]": string.ascii_uppercase,
    "[aeiouà-åè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωά-ίό-ώ]": "αεηιο",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsHebrew}": _char_range("\N{HEBREW LETTER ALEF}", 27),
    r"\p{IsArabic}": _char_range("\N{ARABIC LETTER ALEF}", 20),
    r"\p{IsDevanagari}": _char_range("\N{DEVANAGARI LETTER KA}", 37),
    r"\p{IsHiragana}": _char_range("か", 64),
    r"\p{IsKatakana}": _char_range("カ", 64),
    r"\p{IsHangul}": _char_range("가", 128),
    r"\p{IsHan}": _char_range("一", 128),
    r"\p{L}": "bcdfghklmnprstvz",
}
_HEX_CHAR_CLASSES = {"[0-9a-f]": "0123456789abcdef"}
_ALPHANUMERIC_CHAR_CLASSES = {
    r"\d": string.digits,
    "[A-Z]": string.ascii_uppercase,
    "[a-z]": string.ascii_lowercase,
}

# Suffixes to preserve: an email's top-level domain, or the gendered ending of a name.
_PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "given_name": "(?<=..).$",
    "surname": "(?<=..)(?:sk[ai]|ová|son|dóttir|[ое]ва?|ина?|ск(?:ий|ая)|ο[ςυ]|[ηα]ς?)$",
}

_ATTEMPTS_PER_WIDTH = 6
_MAX_ATTEMPTS = 60


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``entity_kinds`` with one entry per mention.

    Detects email and IP addresses, phone, card, account and social security numbers, labelled
    secrets, and names. Null, empty and PII-free texts are unchanged. The output is deterministic
    for a given ``secret`` and corpus. Anyone who can read the job's query plans can reproduce the
    mapping, so protect its logs as carefully as the secret.
    """
    doc_mentions = _find_mentions(docs)
    mentions = (
        doc_mentions.select("key", posexplode("mentions").alias("place", "mention"))
        .select("key", "place", "mention.*")
        .withColumn(
            "lead", entities.extract_preserved_prefix(col("whole"), col("kind"))
        )
        .withColumn("written", expr("substring(whole, length(lead) + 1)"))
        .withColumn("value", entities.canonicalize(col("written"), col("kind")))
    )
    distinct_entities, n_bytes = checkpoint_with_count(
        mentions.select("kind", "value").distinct(), "96 + 2 * octet_length(value)"
    )
    surrogates = assign_surrogates(distinct_entities, secret)
    replacements = size_aware_join(mentions, surrogates, ["kind", "value"], n_bytes)
    formatted = entities.restore_formatting(
        col("written"), col("kind"), col("surrogate")
    )
    edit = struct("place", "kind", concat("lead", formatted).alias("surrogate"))
    edits, edit_bytes = checkpoint_with_count(
        replacements.groupBy("key")
        .agg(sort_array(collect_list(edit)).alias("edits"))
        .join(doc_mentions.select("key", "names"), "key"),
        "128 + 96 * size(edits) + 2 * octet_length(array_join(edits.surrogate, ''))",
    )

    segments = split(sanitize_text("row.text"), entities.mention_pattern(col("names")))
    rewritten = entities.interleave(segments, col("edits.surrogate"))
    return unpack_columns(
        size_aware_join(
            pack_columns(docs, key=document_key()), edits, ["key"], edit_bytes, "left"
        ),
        text=when(col("edits").isNotNull(), rewritten).otherwise(col("row.text")),
        entity_kinds=coalesce("edits.kind", array()),
    )


def assign_surrogates(distinct_entities: DataFrame, secret: str) -> DataFrame:
    """Add a unique ``surrogate`` for each distinct ``kind`` and canonical ``value``.

    Known given names are permuted within their gender and script. Other entities get a generated
    surrogate, with a retry if it collides with any entity's value or surrogate. Surrogates grow by
    one character every few attempts in case a format runs out of unused values.
    """
    key = _digest(secret)
    name_map = _permute_given_names(key)
    mapped_name = try_element_at(
        map_from_arrays(lit(list(name_map)), lit(list(name_map.values()))), "value"
    )
    is_known_name = col("value").isin(list(name_map))
    assigned = [
        distinct_entities.filter(is_known_name).withColumn("surrogate", mapped_name)
    ]
    pending = distinct_entities.filter(~is_known_name)
    # Reserved values have a null kind, so they sort before any candidate that collides with them.
    window = Window.partitionBy("surrogate").orderBy("kind", "value")

    for attempt in range(_MAX_ATTEMPTS):
        seed = sha2(concat_ws(" ", lit(f"{key} {attempt}"), "kind", "value"), 256)
        candidates = _generate_surrogates(
            pending.withColumn("seed", seed), attempt // _ATTEMPTS_PER_WIDTH
        )
        reserved = [distinct_entities.select(col("value").alias("surrogate"))]
        reserved += [df.select("surrogate") for df in assigned]
        is_accepted = (row_number().over(window) == 1) & ~col("surrogate").isin(
            list(name_map)
        )
        results, n_collisions = checkpoint_with_count(
            candidates.unionByName(
                reduce(DataFrame.union, reserved), allowMissingColumns=True
            )
            .withColumn("won", is_accepted)
            .filter("kind IS NOT NULL"),
            "int(NOT won)",
        )
        assigned.append(results.filter("won").drop("won"))
        if not n_collisions:
            return reduce(DataFrame.union, assigned)
        pending = results.filter("NOT won").select("kind", "value")
    raise RuntimeError(f"no unused surrogates are left for {n_collisions} entities")


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return ``names`` and ``mentions`` for each distinct document that contains PII."""
    texts = docs.select(document_key().alias("key"), sanitize_text().alias("text"))
    with_names = evaluate_once(texts, names=entities.extract_person_names(col("text")))
    matches = regexp_extract_all("text", entities.mention_pattern(col("names")), 0)
    classified = transform(
        "matches",
        lambda mention: struct(
            mention.alias("whole"),
            entities.classify_mention(mention, col("names")).alias("kind"),
        ),
    )
    return checkpoint(
        evaluate_once(with_names, matches=matches)
        .filter("size(matches) > 0")
        .select("key", "names", classified.alias("mentions"))
        .dropDuplicates(["key"])
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _permute_given_names(key: str) -> dict[str, str]:
    """Build a keyed cyclic permutation of the known given names within each gender and script."""
    name_map: dict[str, str] = {}
    for names in entities.GIVEN_NAMES.values():
        shuffled = sorted(map(str.lower, names), key=lambda name: _digest(key + name))
        name_map |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return name_map


def _generate_surrogates(seeded: DataFrame, n_extra: int) -> DataFrame:
    """Generate each entity's ``surrogate`` from its ``seed``, padded by ``n_extra`` characters."""
    kind, value = col("kind"), col("value")
    suffix = coalesce(
        *(
            when(kind == name, regexp_extract(value, pattern, 0))
            for name, pattern in _PRESERVED_SUFFIX_PATTERNS.items()
        ),
        lit(""),
    )
    padding = repeat(
        coalesce(regexp_substr(value, lit(r"[\p{L}\d]")), lit("0")), n_extra
    )
    stem = concat(padding, left(value, length(value) - length(suffix)))
    is_hex = (kind == "ipv6") | (kind == "secret") & value.rlike(
        "^([0-9a-f]+|[0-9A-F]+)$"
    )
    hex_digits = _scramble(lower(stem), _HEX_CHAR_CLASSES)
    scrambled = (
        when(is_hex & (value == lower(value)), hex_digits)
        .when(is_hex, upper(hex_digits))
        .when(kind == "secret", _scramble(stem, _ALPHANUMERIC_CHAR_CLASSES))
        .otherwise(_scramble(stem, _PHONETIC_CHAR_CLASSES))
    )
    surrogate = (
        when(kind == "ipv4", _generate_ipv4_address(value, keep_widths=not n_extra))
        .when(kind == "card", _generate_card_number(value, col("drawn")))
        .when(kind == "iban", _generate_iban(value, col("drawn")))
        .otherwise(concat("drawn", suffix))
    )
    return seeded.withColumn("drawn", scrambled).select(
        "kind", "value", surrogate.alias("surrogate")
    )


def _seeded_index(pos: Column, n_choices: Column | int) -> Column:
    """Return a deterministic index in ``[0, n_choices)`` from the row's seed and ``pos``."""
    return pmod(xxhash64("seed", pos), lit(n_choices)).cast("int")


def _scramble(text: Column, char_classes: Mapping[str, str]) -> Column:
    """Replace each character with one from its class, leaving unmatched characters unchanged."""

    def replace_char(char: Column, pos: Column) -> Column:
        choices = [
            when(
                char.rlike(pattern),
                substring(lit(pool), _seeded_index(pos, len(pool)) + 1, 1),
            )
            for pattern, pool in char_classes.items()
        ]
        return coalesce(*choices, char)

    return array_join(transform(split(text, ""), replace_char), "")


def _generate_ipv4_address(value: Column, keep_widths: bool) -> Column:
    """Generate an IPv4 address, optionally matching the digit count of each octet in ``value``."""

    def generate_octet(octet: Column, pos: Column) -> Column:
        if not keep_widths:
            return _seeded_index(pos, 256)
        limits = lit([0, 10, 100, 256])
        low = limits[length(octet) - 1]
        high = limits[length(octet)]
        return low + _seeded_index(pos, high - low)

    return array_join(
        transform(split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_card_number(value: Column, scrambled: Column) -> Column:
    """Concatenate the network digit of ``value``, scrambled digits and a Luhn check digit."""
    payload = concat(substring(value, 1, 1), substr(scrambled, lit(3)))
    weighted = transform(
        reverse(split(payload, "")),
        lambda digit, pos: digit.cast("int") * (2 - pos % 2),
    )
    total = aggregate(
        weighted, lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _generate_iban(value: Column, scrambled: Column) -> Column:
    """Concatenate the country code of ``value``, mod-97 check digits and a scrambled BBAN."""
    country = substring(value, 1, 2)
    bban = substr(scrambled, lit(5))
    chars = split(concat(bban, country, lit("00")), "")
    remainder = aggregate(
        transform(chars, lambda char: conv(char, 36, 10).cast("int")),
        lit(0),
        lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)
