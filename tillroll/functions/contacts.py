"""Normalization and masking of email addresses and phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, regexp_replace, when

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.functions.text import SPACE, trim

# Masks published in place of contact details. Fixed values reveal neither presence nor length.
EMAIL_MASK = "****@****.***"
PHONE_MASK = "**********"

# Patterns for contact details in free text. Neither backtracks, so matching is linear in the text length.
_DELIMITERS = f"{SPACE}<>(),;"
EMAIL_IN_TEXT = f"(?<![^{_DELIMITERS}])[^@{_DELIMITERS}]*+@[^{_DELIMITERS}]*+"
PHONE_IN_TEXT = "[0-9](?:[ -]?+[0-9]){9,}+"

_EMAIL_ADDRESS = rf"^{SPACE}*+[^@{SPACE}]++@[^@{SPACE}]++{SPACE}*+\z"
_ONE_DIGIT_REPEATED = r"^(.)\1*+\z"


def mask_emails_in(text: ColumnOrName) -> Column:
    """Replace each token containing an @ in free text with the email mask."""
    return regexp_replace(text, EMAIL_IN_TEXT, EMAIL_MASK)


def mask_phones_in(text: ColumnOrName) -> Column:
    """Replace each sequence of ten or more digits in free text with the phone mask."""
    return regexp_replace(text, PHONE_IN_TEXT, PHONE_MASK)


def normalize_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address. Return null unless it is two whitespace-free parts joined by one @."""
    text = as_column(text)
    return when(text.rlike(_EMAIL_ADDRESS), lower(trim(text)))


def normalize_phone(text: ColumnOrName) -> Column:
    """Extract a phone number's digits. Return null for fewer than ten, or a placeholder of one repeated digit."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when((length(digits) >= 10) & ~digits.rlike(_ONE_DIGIT_REPEATED), digits)
