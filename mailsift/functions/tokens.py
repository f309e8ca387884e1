"""Missing-value token lists and placeholders used by the cleaning jobs."""

from __future__ import annotations

# Cells equal to one of these are read as missing when a table is loaded:
# the cleaner's own list (na, NA, Unknown and the empty string) followed by
# pandas' default NA strings.
LOAD_TOKENS = (
    "na", "NA", "Unknown", "",
    "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Category columns (sending time, weekday): exact matches that mean missing.
CATEGORY_TOKENS = ("nan", "NaT", "NA", "na", "", "Unknown")

# Free-text columns: matched after stripping and lower-casing.
TEXT_TOKENS = ("nan", "na", "n/a", "none", "null", "", "no data", "nil")

# Value given to a category column that has no value at all.
CATEGORY_FALLBACK = "Unknown"

# Value given to an empty free-text cell.
TEXT_PLACEHOLDER = "No data provided"
