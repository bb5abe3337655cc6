"""Constants that fix the catalog's text and format conventions."""

# The 29 code points that Python's ``str.strip()`` removes (``str.isspace``):
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.  Outer whitespace of every text value is
# removed with exactly this set, so NBSP and the ideographic space go too while
# the zero-width space stays.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-field values that a CSV reader with pandas defaults turns into a
# missing value; the analysis stage treats these exactly like an empty field.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Separator of the joined tag string.
TAG_SEP = "|"

# Text that a null keyword element becomes when tags are joined.
NULL_KEYWORD_TEXT = "None"


# Default collection stop rules: stop once this many matches were kept, or
# once the last jurisdiction of a page sorts after this bound.
DEFAULT_TARGET = 100
DEFAULT_BOUND = "U"

# Default jurisdiction and page address base of the catalog being built.
DEFAULT_JURISDICTION = "Ujjal Pradesh"
DEFAULT_BASE_URL = "https://catalog.example.org"

# Largest magnitude of epoch seconds that still maps to a calendar day
# (the nanosecond range of a signed 64-bit timestamp, years 1677 to 2262).
MAX_EPOCH_SECONDS = 9223372036.854775807

# Names of the raw JSON keys of a catalog record.
RAW_FIELDS = {
    "uuid": "uuid",
    "title": "title",
    "jurisdiction": "field_asset_jurisdiction:name",
    "organization": "field_ministry_department:name",
    "sector": "field_sector:name",
    "keywords": "keywords",
    "created": "created",
    "changed": "changed",
    "description": "body:value",
    "alias": "node_alias",
}

# Column names of the same fields in the typed landed-records table.
LANDED_FIELDS = {
    "uuid": "uuid",
    "title": "title",
    "jurisdiction": "field_asset_jurisdiction_name",
    "organization": "field_ministry_department_name",
    "sector": "field_sector_name",
    "keywords": "keywords",
    "created": "created",
    "changed": "changed",
    "description": "body_value",
    "alias": "node_alias",
}
