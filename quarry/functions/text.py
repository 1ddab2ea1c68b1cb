"""Tokens, case folding and skip-pattern deletion as built-in column expressions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, line feed,
# carriage return and form feed. Vertical tab, no-break space and ideographic
# space are ordinary characters, so ``\s`` (which includes vertical tab) is not used.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Above this many patterns the deletions are folded over one array literal
# instead of nesting one expression per pattern, which keeps the plan small.
NESTED_PATTERN_LIMIT = 32

# A pattern without any of these characters matches only itself.
REGEX_CHARACTERS = re.compile(r"[\\^$.|?*+()\[\]{}]")

# A pattern that starts with a repeat, such as ``\S+@\S+``, and the mark that each of its matches holds.
# What follows the mark is plain enough to be valid, so no mistake in a pattern goes unseen.
REPEAT_THEN_MARK = re.compile(r"(?:\\[SsWwDd]|[.\w])[+*]([-@:/=#&%~])(?:(?:\\[SsWwDd.]|[.\w])[+*?]?)*")


def tokens(line: Column | str) -> Column:
    """Array of the tokens of a line, in order; empty for blank lines."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def token_count(line: Column | str) -> Column:
    """Number of tokens in a line, without materialising one row per token.

    A null line has no tokens, whichever way the session reports the size of
    a null array.
    """
    return F.greatest(F.size(tokens(line)), F.lit(0)).cast("bigint")


def fold_case(line: Column | str, case_sensitive: bool = True) -> Column:
    """Lower-case the line by Unicode rules when case sensitivity is off."""
    return _col(line) if case_sensitive else F.lower(_col(line))


def strip_patterns(line: Column | str, patterns: Sequence[str]) -> Column:
    """Delete every non-overlapping match of each regex, one pattern after another.

    Each pattern runs once over the result of the previous one, so a deletion
    can create a match for a later pattern. Empty patterns delete nothing and
    are skipped. Patterns use Java regular-expression syntax.

    A pattern that starts with a repeat is tried from each character to the end
    of its word, which takes longer than all else. Deleting adds no characters,
    so lines without the mark that such a pattern needs skip it.
    """
    active = [p for p in patterns if p != ""]
    out = _col(line)
    if len(active) <= NESTED_PATTERN_LIMIT:
        marks = {p: found[1] for p in active if (found := REPEAT_THEN_MARK.fullmatch(p))}
        every = _delete_each(out, active)
        if not marks:
            return every
        has_mark = reduce(Column.__or__, [F.contains(out, F.lit(mark)) for mark in sorted(set(marks.values()))])
        return F.when(has_mark, every).otherwise(_delete_each(out, [p for p in active if p not in marks]))
    return F.aggregate(
        F.array(*[F.lit(p) for p in active]),
        out,
        lambda acc, pattern: F.regexp_replace(acc, pattern, F.lit("")),
    )


def _delete_each(text: Column, patterns: Sequence[str]) -> Column:
    for pattern in patterns:
        delete = F.regexp_replace if REGEX_CHARACTERS.search(pattern) else F.replace
        text = delete(text, F.lit(pattern), F.lit(""))
    return text


def clean_line(line: Column | str, patterns: Sequence[str], case_sensitive: bool = True) -> Column:
    """Fold case first (when asked), then delete the skip patterns."""
    return strip_patterns(fold_case(line, case_sensitive), patterns)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
