"""Text cleaning expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space code points: tab to carriage return, space, next
# line, no-break space, ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000A\u000B\u000C\u000D\u0020\u0085\u00A0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200A"
    "\u2028\u2029\u202F\u205F\u3000"
)

# A letter that follows a non-letter starts a new word for title case.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove all Unicode white space (tabs, no-break spaces...) at both ends.

    ``F.trim`` without a character set only removes the ASCII space; ``btrim``
    with the full set compares code points directly, with no regex.
    """
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; empty text becomes null.

    Most text begins and ends with a visible ASCII sign and is taken as it is:
    looking at both ends costs far less than stripping.
    """
    text = _col(c)
    stripped = strip_unicode(text)
    visible = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(visible, text).when(stripped != "", stripped)


def title_case(c: Column | str) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case the rest.

    ``F.initcap`` only breaks words at spaces (``costa-rica`` would give
    ``Costa-rica``); this splits at every non-letter/letter boundary instead.
    """
    words = F.split(_col(c), _WORD_START)
    cased = F.transform(
        words, lambda w: F.concat(F.upper(F.left(w, F.lit(1))), F.lower(F.substr(w, F.lit(2))))
    )
    return F.array_join(cased, "")
