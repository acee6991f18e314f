"""Supplier name validation for publishing, and normalization for matching."""

import re
import string
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label for empty names, and the phrases that identify placeholder suppliers.
UNKNOWN = "UNKNOWN"
BLOCKLIST = (
    "training supplier",
    "generic supplier",
    "test supplier",
    "testing supplier",
    "various supplier",
    "consulting supplier",
    "dummy",
)

# Legal entity suffixes, which are entered inconsistently.
LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "plc",
)

_ACCENTED = "".join(
    c
    for c in map(chr, range(0xE0, 0x180))
    if c.islower() and unicodedata.normalize("NFD", c) != c
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", c)[0] for c in _ACCENTED)


def label_unknown(name: Column) -> Column:
    """Replace ``''`` with ``UNKNOWN``, preserving nulls."""
    return F.when(name == "", UNKNOWN).otherwise(name)


def build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a regex that matches any of the phrases literally, ignoring ASCII case. An empty list matches nothing."""
    return f"(?i:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def rejection_reason(
    name: Column, blocklist: Sequence[str] = BLOCKLIST, letters_only: bool = True
) -> Column:
    """Return why the scorecard excludes a name: ``blocklist``, ``numeric`` or ``characters``; null if it is valid.

    Blocklist phrases also match inside words. The last rule allows only ASCII letters and whitespace, so it also
    rejects real names such as ``3M``; pass ``letters_only=False`` to disable it.
    """
    reason = F.when(name.rlike(build_phrase_pattern(blocklist)), "blocklist").when(
        name.rlike(r"\A[0-9]+\z"), "numeric"
    )
    return (
        reason.when(name.rlike(r"[^A-Za-z\p{IsWhite_Space}]"), "characters")
        if letters_only
        else reason
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_match_key(name: Column) -> Column:
    """Lowercase ASCII letters and strip non-alphanumeric ASCII characters, such as spaces and punctuation."""
    return F.regexp_replace(ascii_lower(name), r"[\p{ASCII}&&[^a-z0-9]]", "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?s)(?=(...))."), 1))


def normalize_words(name: Column) -> Column:
    """Lowercase the name, strip Latin accents, and separate its words with single spaces."""
    unaccented = F.translate(F.lower(name), _ACCENTED, _UNACCENTED)
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}]+", " "))


def core_name(name: Column) -> Column:
    """Apply :func:`normalize_words`, then strip a leading ``the`` and any legal forms after the first word.

    ``The ACME Tools Co., Ltd.`` and ``Acme  Tools`` both normalize to ``acme tools``.
    """
    without_article = F.regexp_replace(normalize_words(name), r"\Athe ", "")
    return F.regexp_replace(
        without_article, rf" {build_phrase_pattern(LEGAL_FORMS)}(?= |\z)", ""
    )
