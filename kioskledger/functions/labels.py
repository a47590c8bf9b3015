"""Text labels for machines and statuses, and site name normalization."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    sha2,
    split,
    substring,
    translate,
    trim,
    try_element_at,
)

from kioskledger.vocabulary import FORMS

# Characters used interchangeably in data entry: alef with madda or hamza, teh marbuta,
# alef maksura and the no-break space.
_CHAR_NORMALIZATION_MAP = {
    "\u0622": "\u0627",
    "\u0623": "\u0627",
    "\u0625": "\u0627",
    "\u0629": "\u0647",
    "\u0649": "\u064a",
    "\u00a0": " ",
}
# Formatting-only characters to strip: tatweel and the two direction marks.
_IGNORED_CHARS = "\u0640\u200e\u200f"


def machine_label(code: Column, location: Column) -> Column:
    """Build a machine label in the format ``<code>_<location>``."""
    return concat(code.cast("string"), lit("_"), location)


def split_machine_label(label: Column) -> tuple[Column, Column]:
    """Split a :func:`machine_label` into code and location, which may contain underscores."""
    parts = split(label, "_", 2)
    return parts[0].cast("bigint"), parts[1]


def localize(token: Column, labels: Mapping[str, str]) -> Column:
    """Look up a token's label; null if the token is null or unmapped."""
    return try_element_at(
        map_from_arrays(lit([*labels]), lit([*labels.values()])), token
    )


def form_token(doc_type: Column) -> Column:
    """Return a form's short English name, such as ``form_50``; null for other document types."""
    return localize(doc_type, {title: token for token, title in FORMS.items()})


def normal_form(name: Column) -> Column:
    """Normalize case, spacing and Arabic letter variants in a site name."""
    normalized = translate(
        name,
        ascii_uppercase + "".join(_CHAR_NORMALIZATION_MAP) + _IGNORED_CHARS,
        ascii_lowercase + "".join(_CHAR_NORMALIZATION_MAP.values()),
    )
    return trim(regexp_replace(normalized, " +", " "))


def with_ascii_digits(text: Column) -> Column:
    """Convert Arabic-Indic digits to ASCII digits."""
    return translate(text, "٠١٢٣٤٥٦٧٨٩", digits)


def file_stem(name: Column) -> Column:
    """Build a safe file stem from any string: a readable slug plus a hash for uniqueness."""
    slug = btrim(
        substring(regexp_replace(name, r"[^\p{L}\p{N}]+", "-"), 1, 40), lit("-")
    )
    return concat_ws("-", nullif(slug, lit("")), sha2(name, 224))
