"""Default missing-value tokens, yes/no encodings and whitespace characters used for cleaning."""

# Common CSV missing-value tokens. Matched against the whole value, case-sensitively and without trimming.
READER_NA_TOKENS = (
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

# Sentinel values treated as missing after trimming and lowercasing.
SENTINELS = ("nan", "?", "error", "invalid", "n/a", "null")

# Binary encoding of trimmed, lowercased flag values. Any other value is treated as missing.
FLAG_VALUES = {"yes": 1, "no": 0}

# Unicode whitespace plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
