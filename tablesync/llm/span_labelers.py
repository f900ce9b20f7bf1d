"""PII entity types and the labeling functions that vote on their candidate spans.

The patterns run in linear time: they only start matching at the beginning of a character run, and
repeated groups use possessive quantifiers, which also prevents stack overflows on long matches.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.llm.expressions import let

Test = Callable[[Column], Column]

# Gazetteers (all entries are lowercase).
GIVEN_NAMES = """
    ahmed ali ana andrea andreas anna anne antonio barbara camille carlos carmen charles chen
    christian claire daniel david elena elizabeth emma fatima francisco hans isabel james jan jane
    javier jean jennifer john jose joseph juan julia karen laura linda luis manuel maria marie
    martin mary michael michel mohammed monika nathalie nicolas olivia patricia paul peter petra
    philippe pierre priya richard robert sabine sarah sophie stefan susan thomas ursula wei william
""".split()
LOCATION_AND_ORG_WORDS = """
    airport avenue bank bridge college company foundation group hospital hotel inc institute ltd
    museum park road school square street university
""".split()
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
ROLE_MAILBOXES = "admin contact info noreply postmaster sales support webmaster".split()
TECHNICAL_CUES = """
    article build error invoice isbn item model order part release section serial sku ticket
    tracking version
""".split()
PHONE_CUES = "call cell fax mobile phone tel telefon téléphone teléfono".split()


def _has_word(words: list[str]) -> Test:
    def predicate(text: Column) -> Column:
        return F.arrays_overlap(F.split(F.lower(text), r"[^\p{L}]+"), F.lit(words))

    return predicate


def _matches(pattern: str) -> Test:
    return lambda text: text.rlike(pattern)


def _abstain(_: Column) -> Column:
    return F.lit(None).cast("boolean")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(index % 2 == 0, digit.cast("int")).otherwise(doubled)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*(1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])\z"),
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    def has_valid_checksum(iban: Column) -> Column:
        rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
        return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1

    return let(F.replace(value, F.lit(" ")), has_valid_checksum)


@dataclass(frozen=True)
class EntityType:
    """A PII entity type. Its candidates are the matches of ``pattern`` that pass ``plausible``.

    Candidates that pass ``certain`` are reported regardless of the votes. ``cued`` checks the text
    preceding a candidate, while the other predicates check its value. ``hint`` is a prefilter:
    texts that do not contain it cannot match and are skipped.
    """

    name: str
    pattern: str
    hint: str = ""
    plausible: Test = F.isnotnull
    certain: Test = _abstain
    well_formed: Test = _abstain
    listed: Test = _abstain
    impersonal: Test = _abstain
    cued: Test = _abstain


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain=F.isnotnull,
        well_formed=_matches(r"\.[A-Za-z]{2,24}\z"),
        listed=lambda value: _has_word(MAIL_PROVIDERS)(
            F.substring_index(value, "@", -1)
        ),
        impersonal=lambda value: F.lower(F.substring_index(value, "@", 1)).isin(
            ROLE_MAILBOXES
        ),
        cued=_has_word("contact correo courriel email mail write".split()),
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=_is_ip_address,
        well_formed=_is_ip_address,
        impersonal=_matches(r"\A(0|10|127|192\.168|255)\."),
        cued=_has_word("client host ip login".split()),
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        plausible=_has_digit_count(13, 19),
        certain=lambda value: _has_digit_count(16, 19)(value) & _passes_luhn(value),
        well_formed=_passes_luhn,
        listed=lambda value: value.rlike(r"\A(3[47]|4|5[1-5]|6011)")
        & _passes_luhn(value),
        cued=_has_word("amex card carte karte mastercard tarjeta visa".split()),
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="+",
        certain=_has_digit_count(8, 15),
        well_formed=_has_digit_count(8, 15),
        listed=_matches(r"\A\+(1|7|3[1-49]|4[1349]|5[25]|61|8[16]|91)\D"),
        cued=_has_word(PHONE_CUES),
    ),
    EntityType(
        "local_phone",
        r"[(0-9](?<![(+\w].)(?<![0-9)][ .-].)(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        well_formed=_matches(r"\A\(?[2-9][0-9]{2}\D+[2-9]"),
        impersonal=_matches(r"\A\(?8(00|33|44|55|66|77|88)"),
        cued=_has_word(PHONE_CUES),
    ),
    EntityType(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint="-",
        well_formed=_matches(r"\A(?!000|666|9)...-(?!00)..-(?!0000)"),
        cued=_has_word("security social ssn".split()),
    ),
    EntityType(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        well_formed=_passes_mod_97,
        cued=_has_word("account compte cuenta iban konto".split()),
    ),
    EntityType(
        "credential",
        r"[AKPSTkpst](?:(?<=A)KIA[A-Z0-9]{16}(?!\w)"
        r"|(?i:(?<=p)assword|(?<=s)ecret|(?<=t)oken|(?<=k)ey) ?[=:] ?[!-~]{8,}+)",
        well_formed=lambda value: value.rlike("[0-9]") | value.startswith("AKIA"),
        listed=_matches(r"(?i)\A(AKIA|password)"),
        cued=_has_word("access api aws login user".split()),
    ),
    EntityType(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?!\p{L}| \p{Lu}\p{Ll})",
        listed=lambda value: F.lower(F.substring_index(value, " ", 1)).isin(
            GIVEN_NAMES
        ),
        impersonal=_has_word(LOCATION_AND_ORG_WORDS),
        cued=_matches(
            r"(?i)\b(dear|dr|frau|herr|madame|mr|mrs|ms|name is|señora?|signed)\W*\z"
        ),
    ),
)


@dataclass(frozen=True)
class Labeler:
    """A labeling function over an entity type, a candidate value and its left context.

    Votes true or false, or null to abstain.
    """

    name: str
    vote: Callable[[EntityType, Column, Column], Column]


_PLACEHOLDER_PATTERN = (
    r"(?i)(\w)(?:\W?\1){7}|1\W?2\W?3\W?4\W?5\W?6\W?7\W?8\W?9|\$\{|<\w"
)

LABELERS = (
    Labeler("regex_format", lambda entity, value, _: entity.well_formed(value)),
    Labeler(
        "regex_placeholder",
        lambda entity, value, _: F.when(value.rlike(_PLACEHOLDER_PATTERN), False),
    ),
    Labeler(
        "gazetteer_listed", lambda entity, value, _: F.when(entity.listed(value), True)
    ),
    Labeler(
        "gazetteer_impersonal",
        lambda entity, value, _: F.when(entity.impersonal(value), False),
    ),
    Labeler(
        "context_personal",
        lambda entity, _, left_context: F.when(entity.cued(left_context), True),
    ),
    Labeler(
        "context_technical",
        lambda entity, _, left_context: F.when(
            _has_word(TECHNICAL_CUES)(left_context), False
        ),
    ),
)
