"""Text normalisation as Spark column expressions.

Two tracks normalise text differently and both are kept:

* the warehouse load trims plain spaces only (``trim_spaces``) and compares
  labels case-insensitively (``fold_case``);
* the QA track strips every Unicode whitespace character, as Python's
  ``str.strip`` does, and title-cases channel names letter run by letter run,
  as Python's ``str.title`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace() is true): ASCII
# tab to carriage return, the four information separators 0x1c-0x1f, space,
# next line, no-break space, Ogham space, the en quad to hair space block,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
PY_WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

_STRIP_PATTERN = f"^{PY_WHITESPACE_CLASS}+|{PY_WHITESPACE_CLASS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only (tabs stay)."""
    return F.trim(col_of(c))


def fold_case(c: Column | str) -> Column:
    """Case-folded form used wherever text is compared ignoring letter case."""
    return F.upper(col_of(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, like ``str.strip``."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def title_case(c: Column | str) -> Column:
    """Title-case each run of letters, like Python's ``str.title``.

    ``initcap`` only starts words after spaces (``google_ads`` would give
    ``Google_ads``).  So a space is first inserted after every non-letter,
    ``initcap`` runs, and exactly those inserted spaces are removed again --
    all in built-in, code-generated expressions.
    """
    spaced = F.regexp_replace(col_of(c), r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def canonical_key(c: Column | str, underscores_as_spaces: bool = False) -> Column:
    """Upper-cased, space-trimmed label used to resolve a channel name."""
    x = trim_spaces(c)
    if underscores_as_spaces:
        x = F.replace(x, F.lit("_"), F.lit(" "))
    return fold_case(x)
