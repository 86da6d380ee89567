"""Generate keyed surrogates that preserve an entity's type, format, script and gender."""

import hmac
import ipaddress
import re
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import count

from lendlake.llm.entities import GIVEN_NAMES, iban_remainder, luhn_checksum

# (letters, replacements) for Latin, Cyrillic and Greek vowels and consonants. Substituting within a group keeps names
# pronounceable. The replacement letters never form a gendered surname ending.
_LETTER_GROUPS = (
    ("aeiouy", "aeiou"),
    ("bcdfghjklmnpqrstvwxzß", "bdfghlmnprst"),
    ("аеиоуыэюя", "аеиоу"),
    ("бвгджзклмнпрстфхцчшщъь", "бгдзлмпрст"),
    ("αεηιουω", "αειο"),
    ("βγδζθκλμνξπρσςτφχψ", "βγδκλμνπρτ"),
)
# Final letter of a generated given name, by gender and script.
_NAME_ENDINGS = {
    "female_name": {"LATIN": "a", "CYRILLIC": "а", "GREEK": "α"},
    "male_name": {"LATIN": "o", "CYRILLIC": "р", "GREEK": "ς"},
}
# After this many collisions, assume the format's value space is nearly exhausted and widen it by one character.
_ATTEMPTS_PER_WIDTH = 6


class _KeyedRandom:
    """PRNG using HMAC-SHA-256 in counter mode. Its output cannot be predicted or reversed without the key."""

    def __init__(self, key: bytes, *context: object):
        seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        blocks = (
            hmac.digest(seed, counter.to_bytes(8), "sha256") for counter in count()
        )
        self._numbers = (
            int.from_bytes(block[start : start + 4])
            for block in blocks
            for start in range(0, 32, 4)
        )

    def pick[T](self, options: Sequence[T]) -> T:
        return options[next(self._numbers) % len(options)]

    def like(self, text: str) -> str:
        """Randomize the letters and digits in ``text``, preserving script, case and punctuation."""
        return "".join(self.pick(_similar_characters(character)) for character in text)


def is_listed_name(kind: str, value: str) -> bool:
    """Check whether ``value`` is in ``GIVEN_NAMES`` for this entity kind.

    Listed names are permuted among themselves, so their surrogates are real names and never collide.
    """
    return any(
        value in names for names in GIVEN_NAMES.get(kind.removesuffix("_name"), ())
    )


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate for an entity value. Increment ``attempt`` to retry after a collision."""
    if is_listed_name(kind, value):
        return _build_name_permutation(key, kind)[value]
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_width = attempt // _ATTEMPTS_PER_WIDTH
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            name, _, tld = domain.rpartition(".")
            return f"{rng.like(local_part + '0' * extra_width)}@{_KeyedRandom(key, 'domain', domain).like(name)}.{tld}"
        case "card":
            payload = value[0] + rng.like(value[1:-1] + "0" * extra_width)
            return payload + str(-luhn_checksum(payload + "0") % 10)
        case "iban":
            account = rng.like(value[4:] + "0" * extra_width)
            return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + account):02}{account}"
        case "ssn":
            number = f"{rng.pick(range(1, 666)):03}{rng.pick(range(1, 100)):02}{rng.pick(range(1, 10_000)):04}"
            return number + rng.like("0" * extra_width)
        case "phone":
            return rng.like(value + "0" * extra_width)
        case "ipv4":
            ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}
            return ".".join(
                str(
                    rng.pick(range(256) if extra_width else ranges_by_width[len(octet)])
                )
                for octet in value.split(".")
            )
        case "ipv6":
            groups = (
                group if group == "0000" else f"{rng.pick(range(0x1000, 0x10000)):x}"
                for group in value.split(":")[1:]
            )
            return ":".join([value[:4], *groups])
        case "secret" if (
            re.fullmatch("[0-9a-f]+|[0-9A-F]+", value) and not value.isdecimal()
        ):
            token = "".join(
                rng.pick("0123456789abcdef") for _ in range(len(value) + extra_width)
            )
            return token.upper() if value.isupper() else token
    surrogate = rng.like(value + (value[-2:].lower() * extra_width)[:extra_width])
    return surrogate[:-1] + _NAME_ENDINGS.get(kind, {}).get(
        _unicode_script(value[-1]), surrogate[-1]
    )


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format the surrogate to match the spacing, case and digit script of the original mention."""
    if kind == "ipv6":
        surrogate = (
            ipaddress.ip_address(surrogate).compressed if "::" in mention else surrogate
        )
    if kind in ("email", "ipv6"):
        cased = (
            new.upper() if old.isupper() or mention.isupper() else new
            for new, old in zip(surrogate, mention)
        )
        return "".join(cased) + surrogate[len(mention) :]
    if kind not in ("card", "iban", "ssn", "phone"):
        return surrogate
    positions = [
        position for position, character in enumerate(mention) if character.isalnum()
    ]
    positions = positions[-9:] if kind == "phone" else positions
    characters = list(mention)
    for position, new in zip(positions, surrogate):
        old = mention[position]
        characters[position] = (
            _similar_characters(old)[int(new)] if old.isdecimal() else new
        )
    return "".join(characters) + surrogate[len(positions) :]


@cache
def _build_name_permutation(key: bytes, kind: str) -> dict[str, str]:
    """Map each listed name to its successor in a keyed cyclic permutation of names with the same gender and script."""
    successors = {}
    for names in GIVEN_NAMES[kind.removesuffix("_name")]:
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        successors.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return successors


@cache
def _similar_characters(character: str) -> str:
    if character.isdecimal():
        return "".join(
            chr(ord(character) - unicodedata.decimal(character) + digit)
            for digit in range(10)
        )
    if not character.isalpha():
        return character
    base_letter = unicodedata.normalize("NFD", character.lower())[0]
    for letters, replacements in _LETTER_GROUPS:
        if base_letter in letters:
            return replacements.upper() if character.isupper() else replacements
    candidates = map(chr, range(ord(character) & ~0xFF, (ord(character) | 0xFF) + 1))
    properties = _unicode_script(character), unicodedata.category(character)
    return "".join(
        other
        for other in candidates
        if (_unicode_script(other), unicodedata.category(other)) == properties
    )


def _unicode_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
