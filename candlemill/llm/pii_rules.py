"""PII detection rules: regex scans that generate candidate spans and labelers that vote on them.

Labelers read the ``kind``, ``span``, ``before`` and ``after`` columns of a candidate span.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    substring,
    when,
)

from candlemill.llm.weak_supervision import ABSTAIN, AGAINST, FOR

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "birth_date", "address", "name")
CONTEXT_CHARS = 40

# Unformatted digits are ambiguous, so only these formats are validated as phone numbers.
_PHONE_LAYOUT = r"^[+(]|^\d{3}[.-]\d{3}[.-]\d{4}$"


class Scan(NamedTuple):
    """A regex for one PII kind. Texts that fail the ``needs`` prefilter cannot match and are skipped.

    A well-formed match of a base scan is always treated as PII, regardless of votes.
    """

    kind: str
    pattern: str
    needs: str = "[0-9]"
    is_base: bool = False


# Capitalised words that precede a name but are not part of it.
SALUTATIONS = "Contact Dear Hello Hi Name Patient Regards Signed Sincerely Thanks"
PASSWORD_LABEL = "(?i)(?:pass(?:phrase|wd|word|wort)|pwd)"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on long runs.
SCANS = (
    Scan(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_base=True,
    ),
    Scan("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_base=True),
    Scan("card", r"[0-9](?:[ -]?[0-9]){15,}+", is_base=True),
    Scan("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    Scan(
        "ip",
        r"(?<![\w:.])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        needs=r":\p{XDigit}{0,4}:",
    ),
    Scan("card", r"3(?<![\w.+-].)[47]\d\d([ -]?)\d{6}\1\d{5}(?![\w-])"),
    Scan("card", r"(?<![\w.+-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w-])"),
    Scan(
        "phone",
        r"(?<![\w+.-])(?:\+\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\w)",
    ),
    Scan("phone", r"\d(?<![\w+./-].|[\d)] .)(?:[ /-]?\d){6,11}+(?![\w-]| \d)"),
    Scan("national_id", r"\d(?<![\w-].)\d\d([ -]?)\d\d\1\d{4}(?![\w-])"),
    Scan(
        "secret",
        rf"""(?<={PASSWORD_LABEL}(?: ?[:=] ?| is )["']?)"""
        r"""(?=\p{L}*+[^\s\p{L}"'.,;])[^\s"']{5,63}[^\s"'.,;]""",
        needs=PASSWORD_LABEL,
    ),
    Scan(
        "iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
    ),
    Scan(
        "secret",
        r"(?<![\w-])(?=AKIA|[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        needs="[0-9]|AKIA",
    ),
    Scan(
        "birth_date", r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?!\w)"
    ),
    Scan("address", r"(?<![\w.+-])\d{1,5}(?: \p{Lu}\p{Ll}++){2,4}"),
    Scan(
        "name",
        r"\p{Lu}(?<![\p{L}\d].)\p{Ll}++(?:(?<=Mr|Mrs|Ms|Dr|Prof)\.)?(?= \p{Lu})"
        rf"(?<!{_regex_alternation(SALUTATIONS)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        needs="",
    ),
)

# Gazetteers: common words in each category, in alphabetical order.
TITLES = "Dr Frau Herr Madame Monsieur Mr Mrs Ms Prof Señor Señora"
GIVEN_NAMES = """
    Ahmed Alice Andreas Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth
    Emily Emma Fatima Francisco François George James Javier Jean Jennifer Jessica John José Joseph
    Juan Julia Jürgen Klaus Laura Linda Lucía Luis Manuel Maria Marie Mary María Michael Miguel
    Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas William Wolfgang Yuki
"""
SURNAMES = """
    Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer Garcia García González
    Hernández Hoffmann Jackson Johnson Jones Khan Kim Kumar López Martin Martínez Meyer Miller
    Moreau Müller Nguyen Patel Pérez Rodríguez Rossi Schmidt Schneider Silva Singh Smith Sánchez
    Tanaka Taylor Thompson Wagner Wang Weber Williams Wilson Zhang
"""
NOT_GIVEN_NAMES = (
    "Apache Creative East General Great New North Public South The This United West"
)
INSTITUTIONS = """
    Bank City Commons Company Corporation Foundation Inc Institute License Ltd University
"""
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
MAIL_HOSTS = "gmail gmx hotmail icloud orange outlook proton yahoo"
# API key prefixes of well-known services.
KEY_PREFIXES = "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"

# Context keywords that precede each kind of PII, then other cues for or against a span being PII.
CUES = {
    "email": "contact correo courriel e-mail email mailto",
    "ip": "client host ip login",
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "phone": "call fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "security ssn taxpayer",
    "iban": "account compte cuenta iban konto",
    "secret": "api_key apikey bearer key passphrase passwd password passwort pwd secret token",
    "birth_date": "birth birthday born dob geboren nacida nacido naissance",
    "address": "address adresse dirección lives resides wohnt",
    "name": f"{SALUTATIONS} nombre",
}
NON_PII_CUES = (
    "build checksum commit invoice isbn md5 order serial sha1 sha256 sku version"
)
NON_PERSON_PRECEDING_WORDS = "a an at das der die el from in la le near of on the this"
PII_FOLLOWING_WORDS = "aged died lives married said says wrote"
NON_PII_FOLLOWING_WORDS = "bytes dollars euros items kg km units"


def is_well_formed() -> Column:
    """Return whether a span passes format validation for its kind, or null if inconclusive."""
    span = col("span")
    digits = regexp_replace(span, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
    return _by_kind(
        {
            "email": lit(True),
            "ip": span.rlike(rf"^(?:(?>{octet}\.)){{3}}{octet}$")
            | span.rlike(r"^(?:\w++:){7}\w++$|^(?=.*\d)(?:\w++:)++(?::\w++)++$"),
            "card": length(digits).between(15, 19) & _passes_luhn(digits),
            "phone": when(span.rlike(_PHONE_LAYOUT), length(digits).between(8, 15)),
            "national_id": when(
                digits.rlike(r"^(?:000|666|9|...00)|0000$"), False
            ).when(span.contains("-"), True),
            "iban": _iban_remainder(replace(span, lit(" "))) == 1,
            "secret": when(
                span.rlike(r"^(?:A[KS]IA[A-Z0-9]{16}|ghp_\w{36}|AIza.{35})$"), True
            ),
            "name": when(span.rlike(rf"^{_regex_alternation(TITLES)}\.? "), True),
        }
    )


def labeler_votes() -> dict[str, Column]:
    """Return vote columns by labeler name: two regex, two gazetteer and four context labelers."""
    span = col("span")
    before = col("before")
    after = col("after")
    is_placeholder = span.rlike(r"^(\S++) \1(?!\S)|(\w)\2{7}|^[0 .-]++$|EXAMPLE")
    positive_prefixes = {
        "name": rf"(?:^| ){_regex_alternation(GIVEN_NAMES)} ",
        "secret": rf"^{_regex_alternation(KEY_PREFIXES)}",
    }
    positive_suffixes = {
        "name": rf" {_regex_alternation(SURNAMES)}$",
        "address": rf" {_regex_alternation(STREET_WORDS)}$",
        "email": rf"@{_regex_alternation(MAIL_HOSTS)}\.",
    }
    negative_prefixes = {
        "name": rf"^{_regex_alternation(NOT_GIVEN_NAMES)} ",
        "ip": r"^(?:0|127|255)\.",
    }
    negative_suffixes = {
        "name": rf" {_regex_alternation(f'{INSTITUTIONS} {STREET_WORDS}')}$",
        "address": rf" {_regex_alternation(INSTITUTIONS)}$",
    }
    is_valid = col("is_well_formed")
    lowercase_word = rf"(?<!\p{{L}})(?!{_regex_alternation(NON_PERSON_PRECEDING_WORDS)} )\p{{Ll}}++,? \z"
    is_mid_sentence_name = _matches_by_kind(
        before, {"name": lowercase_word}
    ) & ~after.rlike(r"^ \p{Lu}")
    cue_patterns = {kind: _preceding_cue_pattern(words) for kind, words in CUES.items()}
    return {
        "format": _vote(is_valid, ~is_valid),
        "placeholder": _vote(lit(False), is_placeholder),
        "listed_start": _vote(
            _matches_by_kind(span, positive_prefixes),
            _matches_by_kind(span, negative_prefixes),
        ),
        "listed_end": _vote(
            _matches_by_kind(span, positive_suffixes),
            _matches_by_kind(span, negative_suffixes),
        ),
        "words_before": _vote(
            _matches_by_kind(before, cue_patterns),
            before.rlike(_preceding_cue_pattern(NON_PII_CUES)),
        ),
        "assignment": _vote(
            _matches_by_kind(before, {"secret": r"""[:=] ?["']?\z"""}), lit(False)
        ),
        "capitals": _vote(is_mid_sentence_name & ~is_placeholder, lit(False)),
        "words_after": _vote(
            _matches_by_kind(
                after, {"name": rf"^,? {_regex_alternation(PII_FOLLOWING_WORDS)}\b"}
            ),
            after.rlike(rf"^ ?{_regex_alternation(NON_PII_FOLLOWING_WORDS)}\b"),
        ),
    }


def shape() -> Column:
    """Return the word shape: ``A`` per uppercase run, ``a`` per lowercase run, ``0`` per digit."""
    word_shape = col("span")
    for pattern, replacement in ((r"\p{Lu}++", "A"), (r"\p{Ll}++", "a"), (r"\d", "0")):
        word_shape = regexp_replace(word_shape, pattern, replacement)
    return word_shape


def traits() -> dict[str, Column]:
    """Return the classifier's text features: the span itself and its context words."""
    span = col("span")
    before = lower("before")
    after = lower("after")
    word = r"(?<!\p{L})\p{L}++\P{L}*+"
    return {
        "word_before": regexp_extract(before, rf"{word}\z", 0),
        "two_words_before": regexp_extract(before, rf"(?:{word}){{1,2}}\z", 0),
        "word_after": regexp_extract(after, r"^\P{L}*+\p{L}++", 0),
        "spelling": span,
    }


def _preceding_cue_pattern(words: str) -> str:
    """Build a regex for context ending in one of ``words``, followed by up to two filler words."""
    filler = _regex_alternation("address am at el is le no number on")
    return rf"(?iu)(?<!\p{{L}}){_regex_alternation(words)}(?:\W{{1,3}}{filler}){{0,2}}[^\p{{L}}\d]{{0,5}}\z"


def _by_kind(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def _matches_by_kind(text: Column, patterns: Mapping[str, str]) -> Column:
    return _by_kind({kind: text.rlike(pattern) for kind, pattern in patterns.items()})


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return (
        when(is_positive, FOR)
        .when(is_negative, AGAINST)
        .otherwise(ABSTAIN)
        .cast("byte")
    )


def _passes_luhn(digits: Column) -> Column:
    def get_luhn_value(position: Column) -> Column:
        digit = substring(digits, -position, 1).try_cast("int")
        return when((position % 2 == 1) | (digit == 9), digit).otherwise(2 * digit % 9)

    positions = sequence(lit(1), length(digits))
    return (
        aggregate(
            positions, lit(0), lambda acc, position: acc + get_luhn_value(position)
        )
        % 10
        == 0
    )


def _iban_remainder(iban: Column) -> Column:
    """Return the IBAN mod 97, with its first four characters moved last and letters as 10 to 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).try_cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rearranged = regexp_replace(iban, "^(.{4})(.*)", "$2$1")
    return aggregate(split(rearranged, ""), lit(0), update_remainder)
