"""Merchant name normalization for matching spelling variants."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace, translate, trim

from tillsight.functions.columns import ColumnOrName

# Legal entity suffixes, which do not distinguish one business from another.
LEGAL_FORMS = ("co", "company", "corp", "inc", "llc", "ltd")

# Accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def normalize_name(name: ColumnOrName = "merchant_name") -> Column:
    """Lowercase ASCII letters, then collapse and trim spaces. All other characters are preserved."""
    lowercased = translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowercased, " +", " "))


def normalize_business_name(name: ColumnOrName = "merchant_name") -> Column:
    """Lowercase the name and strip accents, punctuation and any legal suffix. Return null if the result is empty."""
    normalized = translate(lower(name), _ACCENTED, _UNACCENTED)
    unaccented = regexp_replace(normalized, r"\p{InCombiningDiacriticalMarks}", "")
    words = trim(regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))
    return nullif(regexp_replace(words, rf" (?:{'|'.join(LEGAL_FORMS)})$", ""), lit(""))
