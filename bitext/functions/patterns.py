"""Character classes shared by the text functions.

Java's ``\\w``, ``\\s`` and ``\\d`` are ASCII-only, while the cleaning rules are
defined over Unicode: a word character is a letter, a digit or ``_``; white space
is any Unicode White_Space character plus the four separators U+001C..U+001F
(which Python's ``str.strip``/``str.split`` also treat as space).  Every pattern
in the package is built from the classes below so that all functions agree.
"""

# One word character: Unicode letter, number or underscore.
WORD = r"[\p{L}\p{N}_]"
# One white-space character.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
# One decimal digit (general category Nd).
DIGIT = r"\p{Nd}"
# One character that is neither a word character nor white space.
PUNCT = r"[^\p{L}\p{N}_\p{IsWhite_Space}\x1c-\x1f]"
# A white-space delimited token from its first word character on; tokens of
# punctuation alone do not match.
TOKEN = rf"{WORD}[^\p{{IsWhite_Space}}\x1c-\x1f]*+"

# The same white-space set spelled out as characters, for Spark's character-set
# trim: the Unicode White_Space code points, then U+001C..U+001F.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
    "\x1c\x1d\x1e\x1f"
)
