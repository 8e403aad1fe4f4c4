"""Column expressions for cleaning and keying free text and names.

Every function here takes and returns ``pyspark.sql.Column`` objects, so the
work stays inside Catalyst and whole-stage code generation: no Python runs per
row.  The match keys follow three conventions that differ in which characters
survive and whether spreadsheet carriage-return artifacts are removed first:

* ``company_key`` / ``person_key`` / ``normalize_text`` (the enrichment keys):
  keep ``a-z0-9-+``, replace ``_x000D_`` first;
* ``plain_company_key`` (the free-text and name-linking company key): keep only
  ``a-z0-9``, ``_x000D_`` survives as the token ``x000d``;
* ``names_person_key`` (the name-linking person key): keep ``a-z0-9-``,
  ``_x000D_`` survives.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip()/str.split() treat as white space.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a Java regex character class.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Legal-form tokens removed from company names (only these can match once the
# name is split into lowercase alphanumeric tokens).
LEGAL_FORMS = [
    "inc", "llc", "ltd", "co", "corp", "corporation", "company",
    "incorporated", "plc", "llp",
]

ARTIFACT = "_x000D_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (Python's set) from a string."""
    return F.regexp_replace(_col(c), f"^{WS_CLASS}+|{WS_CLASS}+\\z", "")


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space (never null itself)."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def _squash(c: Column, keep: str) -> Column:
    """Lower-case, turn characters outside ``keep`` into spaces, collapse, trim."""
    lowered = F.lower(c)
    spaced = F.regexp_replace(lowered, f"[^{keep}]+", " ")
    return F.regexp_replace(spaced, "^ +| +$", "")


def normalize_text(c: Column | str) -> Column:
    """Enrichment normalizer: ``_x000D_`` to space, keep ``a-z0-9-+``.

    Null becomes "".
    """
    c = F.coalesce(_col(c), F.lit(""))
    return _squash(F.replace(c, F.lit(ARTIFACT), F.lit(" ")), "a-z0-9+\\-")


def drop_tokens(c: Column, tokens: list[str]) -> Column:
    """Remove whole space-separated tokens (every occurrence) from a key."""
    words = F.filter(F.split(c, " "), lambda w: (w != F.lit("")) & ~w.isin(tokens))
    return F.array_join(words, " ")


def company_key(c: Column | str) -> Column:
    """Company match key used for exact and partial-token account linking."""
    return drop_tokens(normalize_text(c), LEGAL_FORMS)


def plain_company_key(c: Column | str) -> Column:
    """Company key of the free-text and name-linking jobs: keep only ``a-z0-9``."""
    base = _squash(F.coalesce(_col(c), F.lit("")), "a-z0-9")
    return drop_tokens(base, LEGAL_FORMS)


def plain_text_key(c: Column | str) -> Column:
    """Lower-case, keep only ``a-z0-9`` (others become spaces), collapse and trim."""
    return _squash(F.coalesce(_col(c), F.lit("")), "a-z0-9")


def swap_last_first(c: Column | str) -> Column:
    """``Last, First[, ...]`` becomes ``First Last``; text after a second comma is lost."""
    c = F.coalesce(_col(c), F.lit(""))
    parts = F.split(c, ",", 3)
    first = strip_ws(F.get(parts, 1))
    last = strip_ws(F.get(parts, 0))
    return F.when(c.contains(","), F.concat(first, F.lit(" "), last)).otherwise(c)


def person_key(c: Column | str) -> Column:
    """Person match key of the enrichment job (comma swap, then normalize_text)."""
    return normalize_text(swap_last_first(c))


def names_person_key(c: Column | str) -> Column:
    """Person key of the name-linking job: keep ``a-z0-9-``; ``_x000D_`` survives."""
    return _squash(swap_last_first(c), "a-z0-9\\-")


def token_sort(c: Column | str) -> Column:
    """Split a key on spaces, sort the words by code point and rejoin them."""
    return F.array_join(F.array_sort(F.filter(F.split(_col(c), " "), lambda w: w != F.lit(""))), " ")


def clean_text_field(c: Column | str) -> Column:
    """``_x000D_`` and LF become spaces, then outer white space is stripped.

    Null stays null; inner CR and runs of spaces are kept.
    """
    c = _col(c)
    return strip_ws(F.regexp_replace(F.replace(c, F.lit(ARTIFACT), F.lit(" ")), "\n", " "))


def clean_cell(c: Column | str) -> Column:
    """Sheet-cell cleaning: ``_x000D_``, CR, LF and tab become spaces, then trim.

    Null cells come back as "" so a missing value never turns into text.
    """
    c = F.coalesce(_col(c), F.lit(""))
    return strip_ws(F.regexp_replace(F.replace(c, F.lit(ARTIFACT), F.lit(" ")), "[\\r\\n\\t]", " "))


def combine_text(*cols: Column | str) -> Column:
    """Join text fields with one space each, null counting as ""."""
    return F.concat_ws(" ", *[F.coalesce(_col(c), F.lit("")) for c in cols])


def weighted_text(summary: Column | str, subject: Column | str, description: Column | str) -> Column:
    """Summary three times, subject twice, description once, then normalized."""
    s, j, d = (F.coalesce(_col(x), F.lit("")) for x in (summary, subject, description))
    return normalize_text(F.concat_ws(" ", s, s, s, j, j, d))


def raw_tokens(c: Column | str) -> Column:
    """Split on Python white space, dropping empty pieces (like ``str.split()``)."""
    return F.filter(F.split(F.coalesce(_col(c), F.lit("")), f"{WS_CLASS}+"), lambda w: w != F.lit(""))
