"""Detect personally identifiable information (PII) and secrets in text.

A mention's ``kind`` and ``value`` identify the entity. The value is normalized for spacing and case.
"""

import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Common given names by gender, one list for each of the Latin, Cyrillic and Greek scripts. Names that are also
# ordinary words are excluded.
GIVEN_NAMES = {
    "female": (
        """Alice Amelia Ana Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia Elena Elizabeth Emily Emma
        Fatima Giulia Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María
        Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula""".split(),
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία".split(),
    ),
    "male": (
        """Ahmed Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel David Edward François George
        Giovanni Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Marco Matthew Michael
        Michel Miguel Mohammed Nicolas Pablo Paul Peter Philippe Pierre Richard Robert Stefan Thomas William""".split(),
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
        "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ),
}
# Honorifics, grouped by the gender they imply.
_TITLES = {
    "female": "Mrs Ms Miss Frau Mme Madame Sra Señora г-жа".split(),
    "male": "Mr Herr Herrn Monsieur Sr Señor г-н".split(),
    "unknown": "Dr Prof".split(),
}
# Gendered suffixes of Slavic and Greek surnames. They are excluded from the mention so that relatives share a stem.
_GENDERED_ENDING = regex.compile(
    r"(?<=\p{L}{3})(?:[oe]va?|sk[iay]|[оеё]ва?|ина?|ский|ская|ος|ου|ης)\Z"
)

_GENDER_BY_NAME = {
    name: gender
    for gender, scripts in GIVEN_NAMES.items()
    for names in scripts
    for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in _TITLES.items() for title in titles
}
_NAME_WORD_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?\b"
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?:(?P<title>\L<titles>)\.? ){{1,3}}+(?:(?P<given>{_NAME_WORD_PATTERN}) )?|(?:(?P<given>\L<names>) ){{1,2}})"
    rf"(?:\p{{Lu}}\. )?(?P<family>{_NAME_WORD_PATTERN})",
    titles=list(_GENDER_BY_TITLE),
    names=list(_GENDER_BY_NAME),
)


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_digits(text: str) -> str:
    return "".join(
        str(unicodedata.decimal(character))
        for character in text
        if character.isdecimal()
    )


def _parse_card_number(text: str) -> str | None:
    return (
        digits
        if luhn_checksum(digits := _extract_digits(text)) == 0 and len(set(digits)) > 1
        else None
    )


def _parse_phone(text: str) -> str | None:
    """Normalize a phone number to its last nine digits, so it matches with or without a country code or trunk prefix."""
    return digits[-9:] if 8 <= len(digits := _extract_digits(text)) <= 15 else None


def _parse_iban(text: str) -> str | None:
    return iban if iban_remainder(iban := text.replace(" ", "")) == 1 else None


def _parse_ip_address(text: str) -> str | None:
    try:
        return ipaddress.ip_address(text).exploded
    except ValueError:
        return None


class _Detector(NamedTuple):
    kind: str
    # A loose prefilter regex, run on a fast automaton-based engine so that most texts skip the exact pattern.
    clue: str
    pattern: re.Pattern
    value_of: Callable[[str], str | None]


_SECRET_NAMES = "token|secret|password|passwd|api[_-]?key|access[_-]?key"
_SECRET_PREFIXES = "AKIA|gh[opsu]_|sk-|xox[abp]-"
_DETECTORS = (
    _Detector(
        "secret",
        rf"""(?i)(?:{_SECRET_NAMES})["']?\s*[:=]""",
        re.compile(
            rf"""(?i)(?:{_SECRET_NAMES})["']?\s*+[:=]\s*+(?:["']([^\s"']{{8,}}+)["']|(?=[\w+/-]*?\d)([\w+/-]{{8,}}))"""
        ),
        str,
    ),
    _Detector(
        "secret",
        _SECRET_PREFIXES,
        re.compile(rf"\b(?:{_SECRET_PREFIXES})(?=[\w-]{{0,64}}?\d)([\w-]{{16,}})"),
        str,
    ),
    _Detector(
        "email",
        "@",
        re.compile(r"(?<!\w)(\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,24})"),
        str.lower,
    ),
    _Detector(
        "iban",
        r"[A-Z]{2}\d\d",
        re.compile(r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)\b", re.ASCII),
        _parse_iban,
    ),
    _Detector(
        "card",
        r"(?:\p{Nd}[ -]?){13}",
        re.compile(
            r"(?<![\w+])(?<!\d\.)(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
        ),
        _parse_card_number,
    ),
    _Detector(
        "ssn",
        r"\d-\d\d-\d",
        re.compile(r"(?<![\w-])(?!000|666|9)(\d{3}-\d\d-\d{4})(?!-?\d)"),
        _extract_digits,
    ),
    _Detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        re.compile(r"(?<!\w)(?<!\d\.)((?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)"),
        _parse_ip_address,
    ),
    _Detector(
        "ipv6",
        r":[\da-fA-F]*:",
        re.compile(
            r"(?i)(?<![\w:])([23f][\da-f]{3}(?::[\da-f]{0,4}){1,6}:[\da-f]{1,4})\b"
        ),
        _parse_ip_address,
    ),
    _Detector(
        "phone",
        r"\+\p{Nd}|\p{Nd}[ .-]\p{Nd}{4}|0\d\d",
        re.compile(
            r"(?<![\w+])(?<!\d[.-])((?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?!\d)"
        ),
        _parse_phone,
    ),
    # Common Chinese surnames followed by an honorific.
    _Detector(
        "surname",
        "先生|女士|小姐",
        re.compile("([王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗])(?=先生|女士|小姐)"),
        str,
    ),
)
_NAME_PREFILTER_PATTERN = rf"(?:{'|'.join([*_GENDER_BY_NAME, *_GENDER_BY_TITLE])})\.? "


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return each text's mentions, ordered by position. Overlaps resolve to the earliest mention, then the longest."""
    mentions_by_row = [[] for _ in range(len(texts))]

    def prefilter_texts(prefilter_pattern: str) -> Iterator[tuple[int, str]]:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ).to_pylist():
            yield row, texts[row].as_py()

    for kind, prefilter_pattern, pattern, parse_value in _DETECTORS:
        for row, text in prefilter_texts(prefilter_pattern):
            for match in pattern.finditer(text):
                if (value := parse_value(match[match.lastindex])) and any(
                    map(str.isalnum, value)
                ):
                    mentions_by_row[row].append(
                        Mention(*match.span(match.lastindex), kind, value)
                    )
    for row, text in prefilter_texts(_NAME_PREFILTER_PATTERN):
        mentions_by_row[row] += _find_person_names(text)
    return [_drop_overlapping_mentions(mentions) for mentions in mentions_by_row]


def _find_person_names(text: str) -> Iterator[Mention]:
    """Find names that start with a title or a known given name, and yield every occurrence of their name parts."""
    kind_by_word = {}
    for match in _PERSON_PATTERN.finditer(text):
        title_gender = min(
            (_GENDER_BY_TITLE[title] for title in match.captures("title")),
            default="unknown",
        )
        for given_name in match.captures("given"):
            kind_by_word.setdefault(
                given_name, f"{_GENDER_BY_NAME.get(given_name, title_gender)}_name"
            )
        kind_by_word.setdefault(match["family"], "surname")
    for word in (
        regex.finditer(rf"\b{_NAME_WORD_PATTERN}", text) if kind_by_word else ()
    ):
        if kind := kind_by_word.get(word[0]):
            name = _GENDERED_ENDING.sub("", word[0]) if kind == "surname" else word[0]
            yield Mention(word.start(), word.start() + len(name), kind, name)


def _drop_overlapping_mentions(mentions: list[Mention]) -> list[Mention]:
    non_overlapping = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
