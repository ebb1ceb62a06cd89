"""PII type definitions: candidate patterns and the rules for each labelling function.

Candidate patterns use possessive quantifiers and only start where a match is possible, so they run
in linear time and cannot overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from samplekin.llm.arrays import total

# Gazetteers.
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn co com de edu es eu fr gov in info io it jp net nl org ru uk"
)
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
KEY_PREFIXES = (
    "AIza AKIA ASIA ghp_ gho_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
)
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
GREETINGS = "Ask Call Contact Dear Email Hello Hi Regards Sincerely Thanks"
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrew Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David "
    "Elizabeth Emily Emma Fatima Hans Isabel Ivan James Jane Jean Jennifer Jessica John José Joseph "
    "Juan Julia Karen Klaus Laura Linda Luis Maria María Marie Mark Mary Matthew Michael Mohammed "
    "Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas Ursula "
    "Wei William"
)


@dataclass(frozen=True)
class PiiType:
    """A candidate pattern and its labelling rules. A labelling function without a rule abstains.

    ``needs`` is a cheap prefilter regex that a text must match to have candidates. ``shape`` and
    ``gazetteer`` are matched against the span, and ``cue`` against the preceding words. Only ``check``
    and an ``exhaustive`` gazetteer can cast negative votes. A ``base`` span that passes its check is
    reported regardless of the votes.
    """

    name: str
    pattern: str
    needs: str
    cue: str
    shape: str | None = None
    gazetteer: str | None = None
    exhaustive: bool = False
    check: Callable[[Column], Column] | None = None
    base: bool = False


def any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    return F.forall(F.split(span, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(span: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = total(
        F.transform(F.reverse(F.split(_extract_digits(span), "")), luhn_term)
    )
    return F.length(_extract_digits(span)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_phone_length(span: Column) -> Column:
    return F.length(_extract_digits(span)).between(9, 15)


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.regexp_replace(span, " ", ""), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


_DIGIT = "[0-9]"
_MAIL_CUE = any_of("contact correo courriel e-?mail write")
_PHONE_CUE = any_of(
    "call cell fax mobile phone tel telefon teléfono telephone téléphone"
)
_IP_CUE = any_of("client host ip ipv6 login server")
_KNOWN_DOMAIN = rf"(?i)\W{any_of(TOP_LEVEL_DOMAINS)}$"

# Context words indicating that the following number or code is not PII.
NEGATIVE_CUE = any_of(
    "build checksum commit digest doi hash invoice isbn md5 order serial sha sha1 sha256 sku version"
)

# Spans with the same start offset are listed in this order.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cue=_MAIL_CUE,
        shape=r"\.[A-Za-z]{2,24}$",
        gazetteer=_KNOWN_DOMAIN,
        base=True,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs=_DIGIT,
        cue=_IP_CUE,
        check=_has_valid_octets,
        base=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        needs=_DIGIT,
        cue=any_of("amex card carte credit debit karte mastercard tarjeta visa"),
        shape=r"^\d{4}(?:([ -])\d{4}\1\d{4}\1\d{4}|([ -])\d{6}\2\d{5})$",
        gazetteer=r"^(?:4\d|5[1-5]|2[2-7]|3[47]|6[05])(?:[ -]?\d){13,14}$",
        exhaustive=True,
        check=_is_card_number,
        base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs=_DIGIT,
        cue=_PHONE_CUE,
        shape=r"^\+\d{1,3} \(\d{2,4}\) \d{3,4}[ -]\d{4}$",
        check=_is_phone_length,
        base=True,
    ),
    PiiType(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]at[\])]",
        cue=_MAIL_CUE,
        gazetteer=_KNOWN_DOMAIN,
    ),
    PiiType(
        "ip",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+(?![\w:])",
        needs=":",
        cue=_IP_CUE,
        shape=r"^(?:\w+:){7}\w+$|^(?=\w*\d)\w{4}(?::\w+)*::",
    ),
    PiiType(
        "phone",
        r"(?=[(\d])(?<![\w+.-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![ .-]?\d)",
        needs=_DIGIT,
        cue=_PHONE_CUE,
        shape=r"^(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
    ),
    PiiType(
        "national_id",
        r"\d(?<![\d-]\d)\d\d-\d{2}-\d{4}(?![\d-])",
        needs=_DIGIT,
        cue=any_of("id security ssn taxpayer"),
        check=lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        needs=_DIGIT,
        cue=any_of("account compte cuenta iban konto"),
        gazetteer=f"^{any_of(IBAN_COUNTRIES)}",
        check=_is_iban,
    ),
    PiiType(
        "secret",
        r"(?<![\w+-])(?=[A-Za-z_+-]*+\d)(?=[\d_+-]*+[A-Za-z])[\w+-]{20,}+={0,2}",
        needs=_DIGIT,
        cue=any_of("apikey auth bearer key passwd password pwd secret token"),
        gazetteer=f"^{any_of(KEY_PREFIXES)}",
    ),
    PiiType(
        "birth_date",
        r"\d(?<!\d\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\d)",
        needs=_DIGIT,
        cue=any_of("birth birthday born dob geboren nacida nacido née"),
    ),
    PiiType(
        "address",
        r"\d(?<!\d\d)\d{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        needs=_DIGIT,
        cue=any_of("address adresse dirección lives resides"),
        gazetteer=rf" {any_of(STREET_TYPES)}\b",
    ),
    PiiType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{any_of(f'{TITLES} {GREETINGS}')})"
        r"(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}",
        needs=r"\p{Lu}",
        cue=any_of(f"{TITLES} dear name patient regards signed sincerely"),
        gazetteer=rf"(?:^| ){any_of(GIVEN_NAMES)} ",
    ),
)

BASE_KINDS = tuple(pii_type.name for pii_type in PII_TYPES if pii_type.base)
