"""Text transforms as Spark column expressions.

Every function takes a column (or column name) and returns a column, runs inside
the JVM (whole-stage code generation where Spark supports it) and propagates
null.  None of them drops a row; gates decide about rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bitext.functions.patterns import PUNCT, SPACE, WHITESPACE_CHARS, WORD
from bitext.functions.unicode import normalize_unicode

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: ColumnOrName) -> Column:
    """Remove the leading and trailing run of white space (tab, NBSP and
    ideographic space included).  U+FEFF is not white space and stays."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_tags(c: ColumnOrName) -> Column:
    """Delete every ``<...>`` span with at least one character inside.

    No space is inserted and no entity is decoded: ``a<br>b`` gives ``ab``."""
    return F.regexp_replace(_col(c), "<[^>]+>", "")


def collapse_char_runs(c: ColumnOrName, protect_digits: bool = False) -> Column:
    """A run of four or more equal code points (other than LF) becomes one.

    Digits count too by default, so ``10000`` becomes ``10``; with
    ``protect_digits`` digit runs are left alone.  Runs of two or three stay."""
    pattern = r"([^\n\p{Nd}])\1{3,}" if protect_digits else r"([^\n])\1{3,}"
    return F.regexp_replace(_col(c), pattern, "$1")


def collapse_word_runs(c: ColumnOrName) -> Column:
    """A word repeated after exactly one space keeps only its first copy.

    Case-sensitive and bounded by word edges: ``the the cat`` gives ``the cat``
    while ``the theory`` and ``The the`` stay."""
    pattern = rf"(?<!{WORD})({WORD}++)(?: \1(?!{WORD}))++"
    return F.regexp_replace(_col(c), pattern, "$1")


def capitalize_sentences(c: ColumnOrName, keep_space: bool = False) -> Column:
    """Upper-case the word character that follows ``.``, ``!`` or ``?`` and
    delete the white space in between (``hello. world`` gives ``hello.World``).
    With ``keep_space`` the white space stays (``hello. World``).

    The text is cut at every such gap; each piece after the first starts with
    the word character to upper-case (full case mapping, so ``ß`` gives ``SS``).
    """
    if keep_space:
        pieces = F.split(_col(c), rf"(?<=[.!?])(?={SPACE}*{WORD})")

        def fix(piece: Column) -> Column:
            lead = F.regexp_extract(piece, f"^{SPACE}*", 0)
            k = F.length(lead)
            return F.concat(lead, F.upper(F.substring(piece, k + 1, 1)), F.substring(piece, k + 2, 2**31 - 1))
    else:
        pieces = F.split(_col(c), rf"(?<=[.!?]){SPACE}*(?={WORD})")

        def fix(piece: Column) -> Column:
            return F.concat(F.upper(F.substring(piece, 1, 1)), F.substring(piece, 2, 2**31 - 1))

    fixed = F.transform(pieces, lambda piece, i: F.when(i == 0, piece).otherwise(fix(piece)))
    return F.array_join(fixed, "")


def clean_text(
    c: ColumnOrName,
    *,
    tags: bool = True,
    char_runs: bool = True,
    word_runs: bool = True,
    capitalize: bool = True,
    protect_digits: bool = False,
    keep_space: bool = False,
) -> Column:
    """The four cleaners in their fixed order, each switchable.
    ``protect_digits`` and ``keep_space`` are the corrections of
    ``collapse_char_runs`` and ``capitalize_sentences``; both off by default."""
    out = _col(c)
    if tags:
        out = strip_tags(out)
    if char_runs:
        out = collapse_char_runs(out, protect_digits)
    if word_runs:
        out = collapse_word_runs(out)
    if capitalize:
        out = capitalize_sentences(out, keep_space)
    return out


def curation_clean(c: ColumnOrName, form: str = "NFC", **flags: bool) -> Column:
    """The cleaning every curation job applies to both sides of a pair: strip
    once, the four cleaners, then Unicode normalisation (nothing re-strips)."""
    return normalize_unicode(clean_text(strip_text(c), **flags), form)


def dedup_key(c: ColumnOrName) -> Column:
    """Normalised text for near-duplicate comparison: stripped, lower-cased,
    punctuation deleted, white-space runs squeezed to one space.  A space can
    remain at either end (``hi !`` gives ``hi ``)."""
    out = F.lower(strip_text(c))
    out = F.regexp_replace(out, PUNCT, "")
    return F.regexp_replace(out, f"{SPACE}+", " ")


def flatten_lines(c: ColumnOrName) -> Column:
    """Replace each LF, CR and tab by one space; the length is kept."""
    return F.translate(_col(c), "\n\r\t", "   ")
