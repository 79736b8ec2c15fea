"""Spark SQL expressions for detecting PII and secrets in text.

A *mention* is a text span that refers to an *entity*: a kind and a canonical value. Mentions that
differ only in case, separators, country code or gendered suffix refer to the same entity.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names, by script and gender.
GIVEN_NAMES: NamePools = {
    ("latin", "female"): (
        "Alice Amanda Ana Anna Barbara Camille Carmen Catherine Charlotte Chloé Claire Claudia "
        "Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen "
        "Laura Linda Lisa Lucía Margaret Maria Marie Mary María Monika Nancy Olivia Patricia Petra "
        "Priya Sabine Sarah Sofia Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David Diego Edward "
        "François George Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus "
        "Luis Lukas Manuel Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter Pierre Rahul "
        "Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}
TITLES = "Dr Dra Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Gendered suffixes of Russian and Greek surnames.
GENDERED_ENDING = r"(?<=..)(?:[оеё]ва?|ина?|ский|ская|[οό]ς|ο[υύ]|[ηήαά]ς?)$"

# Access key prefixes used by well-known services.
KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk_live_|sk-|xox[abp]-)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}"

# Patterns for entity kinds that can be recognized without context. The first match takes precedence.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "key": rf"(?:AKIA|ASIA)[A-Z0-9]{{16}}|(?=[gsx]){KEY_PREFIX}[\w-]{{16,255}}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:\d{11,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})|[3-6]\d{12,13}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{2,6}}(?::{_HEX_GROUP}){{1,5}}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    ),
}

# A value after one of these keywords is a secret if it is assigned with "=", quoted or has a digit.
_SECRET = (
    r"""(?<=[=:"']|[=:] )(?<=(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?)"""
    r"""(?:(?<=[="']|= )|(?=\S{0,40}\d))[\p{L}\p{N}][^\s"']{4,}[\p{L}\p{N}]"""
)
_START = r"(?<![\p{L}\p{N}_])"
_END = r"(?![\p{L}\p{N}_])"
_NAME_WORD = r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}{1,30}){1,2}"

# Most words are just letters followed by whitespace and match no entity pattern, so it is faster to
# reject them first.
_NOT_A_PLAIN_WORD = r"(?!\p{L}{1,19}+[.,]?\s)"


def extract_name_words(text: Column, names: NamePools) -> Column:
    """Extract the distinct words of personal names, detected by a leading title or given name."""
    given_name = "|".join(rf"\Q{name}\E" for pool in names.values() for name in pool)
    titled_name = rf"(?:{'|'.join(TITLES)})\.? {_NAME_WORD}(?:[ -]{_NAME_WORD}){{0,2}}"
    surname = rf"(?!\1{_END}){_NAME_WORD}(?:-{_NAME_WORD})?"
    full_name = (
        rf"({given_name})(?:[ -](?!\1)(?:{given_name}))? (?:\p{{Lu}}\. )?{surname}"
    )
    pattern = rf"(?=\p{{Lu}}\p{{Ll}}++\.?[ -]\p{{Lu}}){_START}(?:{titled_name}|{full_name}){_END}"
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    words = F.regexp_extract_all(F.array_join(matches, " "), F.lit(_NAME_WORD), 0)
    return F.array_except(words, F.lit(TITLES))


def mention_pattern(name_words: Column) -> Column:
    """Build a regex for all mentions in a text, including standalone uses of its name words."""
    base_pattern = f"{_START}(?:{_SECRET}|{_NOT_A_PLAIN_WORD}(?:{'|'.join(ENTITY_PATTERNS.values())})"
    return F.concat(
        F.concat_ws("|", F.lit(base_pattern), name_words), F.lit(f"){_END}")
    )


def _classify_mention(mention: Column, names: NamePools) -> Column:
    kind = F.when(
        mention.isin([name for pool in names.values() for name in pool]), "given_name"
    )
    for kind_name, pattern in {**ENTITY_PATTERNS, "surname": _NAME_WORD}.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), kind_name)
    return kind.otherwise("secret")


def find_mentions(text: Column, pattern: Column, names: NamePools) -> Column:
    """Extract each ``mention`` and its ``kind`` from the text, in order of appearance."""
    return F.transform(
        F.regexp_extract_all(text, pattern, 0),
        lambda mention: F.struct(
            mention.alias("mention"), _classify_mention(mention, names).alias("kind")
        ),
    )


def country_code(phone: Column) -> Column:
    """Extract the country code prefix from a phone number."""
    return F.regexp_extract(
        phone, r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d|1(?=(?:\D*\d){10}))", 0
    )


def canonicalize_mention(kind: Column, mention: Column) -> Column:
    """Normalize a mention to the canonical value shared by all mentions of the same entity."""
    national_number = F.substr(mention, F.length(country_code(mention)) + 1)
    return (
        F.when(kind == "phone", F.regexp_replace(national_number, r"\D", ""))
        .when(kind.isin("card", "ssn", "iban"), F.regexp_replace(mention, r"[ -]", ""))
        .when(kind.isin("email", "ipv6"), F.lower(mention))
        .when(
            kind == "surname", F.lower(F.regexp_replace(mention, GENDERED_ENDING, ""))
        )
        .otherwise(mention)
    )
