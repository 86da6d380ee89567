"""Masking and tokenization of card numbers and other identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.conversions import is_full_match

# Roles allowed to see partially masked card numbers, and the placeholders for masked values.
TRUSTED_ROLES = ("DATA_ENG", "ANALYST_ROLE")
HIDDEN_DIGITS = "******"
FULL_MASK = "****MASKED****"
AUDITOR_MASK = "AUDITOR_MASKED"


def partial_mask(card_number: Column) -> Column:
    """Mask all but the first six and last four characters. Values of ten characters or fewer remain fully exposed."""
    return F.concat(
        F.left(card_number, F.lit(6)),
        F.lit(HIDDEN_DIGITS),
        F.right(card_number, F.lit(4)),
    )


def mask_card_number(card_number: Column, role: str | None) -> Column:
    """Mask a card number partially for trusted roles and fully for all others. The full mask also hides nulls."""
    return partial_mask(card_number) if role in TRUSTED_ROLES else F.lit(FULL_MASK)


def tokenize(value: Column | str) -> Column:
    """Return the unsalted SHA-256 hex digest. Tokens work as join keys, but short values can be brute-forced."""
    return F.sha2(value, 256)


def is_token(value: Column) -> Column:
    """Check whether the value matches the output format of ``tokenize``."""
    return is_full_match(value, "[0-9a-f]{64}")
