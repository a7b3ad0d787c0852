"""Regex-based PII detection, implemented entirely as Spark column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    upper,
    when,
    zip_with,
)

# Common given names by gender and script.
GIVEN_NAMES = {
    (
        "female",
        "Latin",
    ): """
        Alice Anna Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Julia Karen Laura Linda Lisa Lucía Maria Marie Mary Olivia Patricia Priya Sarah
        Sofia Susan Ursula""".split(),
    (
        "male",
        "Latin",
    ): """
        Ahmed Antonio Bob Carlos Charles Daniel David François George Henry James Javier John José
        Joseph Jürgen Klaus Luis Matthew Michael Paul Peter Pierre Rahul Richard Robert Stefan
        Thomas William Wolfgang""".split(),
    (
        "female",
        "Cyrillic",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Борис Иван Михаил Николай Павел Сергей".split(),
    (
        "female",
        "Greek",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "male",
        "Greek",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a person's name.
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split()
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL_PATTERN = (
    r"""(?i:token|secret|passw(?:or)?d|(?:api|access)[_-]?key)["']? ?[=:] ?["']?"""
)
_SECRET_PREFIX_PATTERN = "AKIA|gh[pos]_|sk[-_](?:live_)?|xox[bp]-"

# Regex for each entity type. If several match at the same position, the first takes precedence.
PATTERNS = {
    "email": r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@[\p{L}\d-]++(?:\.[\p{L}\d-]++){1,12}",
    "secret": rf"{_SECRET_LABEL_PATTERN}[\w+/.=-]{{7,}}[\w=]|(?:{_SECRET_PREFIX_PATTERN})[\w-]{{16,}}",
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "card": r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "ipv6": rf"{_HEXTET}(?::{_HEXTET}){{7}}"
    rf"|[23Ff][0-9A-Fa-f]\d\d(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
}

# Non-identifying prefixes that are preserved when a mention is replaced.
_PRESERVED_PREFIX_PATTERNS = {
    "secret": f"^(?:{_SECRET_LABEL_PATTERN})?(?:(?:{_SECRET_PREFIX_PATTERN})(?=.{{8}}))?",
    "phone": r"^\+(?:\d{1,3}(?!\d)|[17]|\d\d)",
}

# Entity types written with varying separators, and entity types that are case-sensitive.
GROUPED_KINDS = ["card", "ssn", "phone", "iban"]
_CASE_SENSITIVE_KINDS = ["secret"]

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE_PATTERN = "|".join(TITLES)
_NAME_PATTERN = r"(?:O')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLE_PATTERN})\.? |(?=(?:{_GIVEN_NAME_PATTERN}) {_NAME_PATTERN}))"
    rf"(?:(?:{_TITLE_PATTERN})\.? )?((?:(?:{_GIVEN_NAME_PATTERN}) ){{2}}{_NAME_PATTERN}|{_NAME_PATTERN}(?: {_NAME_PATTERN})?)(?!\p{{L}})"
)
_STRUCTURED_PII_PATTERN = (
    rf"(?<![A-Za-z\d])(?:{'|'.join(PATTERNS.values())})(?![A-Za-z\d])"
)


def extract_person_names(text: Column) -> Column:
    """Extract the distinct person names in a text, each as an array of words.

    A name either follows a title or is a known given name followed by a capitalised word.
    """
    names = array_distinct(regexp_extract_all(text, lit(_PERSON_PATTERN), 1))
    return transform(names, lambda name: split(name, " "))


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches structured PII and any word of the given person names.

    Each word of a name is matched on its own, so a standalone surname is also detected.
    """
    words = sort_array(array_distinct(flatten(names)), asc=False)
    names_pattern = concat(
        lit(r"|(?<!\p{L})(?:"), array_join(words, "|"), lit(r")(?!\p{L})")
    )
    return concat(
        lit(_STRUCTURED_PII_PATTERN), when(size(names) > 0, names_pattern).otherwise("")
    )


def classify_mention(mention: Column, names: Column) -> Column:
    """Return a mention's entity type: a key of ``PATTERNS``, ``given_name`` or ``surname``."""
    type_matches = [
        when(mention.rlike(f"^(?:{pattern})$"), entity_type)
        for entity_type, pattern in PATTERNS.items()
    ]
    starts_full_name = exists(
        names, lambda words: (size(words) > 1) & (words[0] == mention)
    )
    is_given_name = mention.rlike(f"^(?:{_GIVEN_NAME_PATTERN})$") | starts_full_name
    return coalesce(
        *type_matches, when(is_given_name, "given_name").otherwise("surname")
    )


def extract_preserved_prefix(mention: Column, entity_type: Column) -> Column:
    """Extract the prefix to preserve, such as a secret's label or a phone number's country code."""
    prefixes = [
        when(entity_type == type_name, regexp_extract(mention, pattern, 0))
        for type_name, pattern in _PRESERVED_PREFIX_PATTERNS.items()
    ]
    return coalesce(*prefixes, lit(""))


def canonicalize(mention: Column, entity_type: Column) -> Column:
    """Normalize separators or case so that all variants of an entity compare equal."""
    return (
        when(entity_type.isin(GROUPED_KINDS), regexp_replace(mention, r"[^A-Z\d]", ""))
        .when(entity_type.isin(_CASE_SENSITIVE_KINDS), mention)
        .otherwise(lower(mention))
    )


def restore_formatting(original: Column, entity_type: Column, value: Column) -> Column:
    """Apply the separators or letter case of ``original`` to a canonical ``value``."""
    chars = split(value, "")
    recased_chars = zip_with(
        split(original, ""),
        chars,
        lambda original_char, char: when(
            original_char != lower(original_char), upper(char)
        ).otherwise(char),
    )
    return (
        when(
            entity_type.isin(GROUPED_KINDS),
            interleave(split(original, r"[A-Z\d]"), chars),
        )
        .when(entity_type.isin(_CASE_SENSITIVE_KINDS), value)
        .otherwise(array_join(recased_chars, ""))
    )


def interleave(separators: Column, values: Column) -> Column:
    """Interleave two string arrays into a single string, starting with the first separator."""
    return array_join(
        zip_with(separators, values, lambda sep, value: concat_ws("", sep, value)), ""
    )
