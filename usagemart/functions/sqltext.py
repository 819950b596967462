"""SQL-text expressions: cleaning, feature flags and referenced tables.

Everything here is a native column expression (regular expressions and
higher-order array functions), so the mining jobs run inside the JVM on
every executor without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed comment that the SQL editor puts at the top of new tabs; staging
# removes it (case-sensitively) before the text is lower-cased.
EDITOR_BANNER = (
    "-- Note: Unless you save your query, these tabs will NOT persist if you clear "
    "your cookies or change browsers."
)

# Unicode white space as Python's str.isspace sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
UNICODE_SPACE = r"[\s\x{1c}-\x{1f}]"

# Feature flags of SQL text (default mode), as Java regular expressions:
# unanchored, case-sensitive, searched anywhere in the text.
FEATURE_PATTERNS = {
    "has_cte": r"with\s+[\w*.]*\s+as",
    "has_count": r"count\s*\(",
    "has_avg": r"avg\s*\(",
    "has_sum": r"sum\s*\(",
    "has_max": r"max\s*\(",
    "has_min": r"min\s*\(",
    "has_row_number": r"row_number\s",
    "has_join": r"\sjoin\s",
    "has_group_by": r"group\s+by\s",
    "has_having": r"having\s",
    "has_order_by": r"order\s+by\s",
}

# Template flags of dataset SQL.  (?d) makes '.' stop only at LF, as in the
# warehouse's regex dialect, so a '{{ .. }}' spanning a CR still counts.
TEMPLATE_PATTERNS = {
    "has_params": r"(?d)\{\{.+\}\}",
    "has_jinja_template": r"(?d)\{\{\s*.*filter_values.+\}\}",
}

# Strict mode: any letter case, a word boundary before the first word, and an
# ordinary row_number( call counted.
STRICT_FEATURE_PATTERNS = {
    "has_cte": r"(?i)\bwith\s+[\w*.]*\s+as",
    "has_count": r"(?i)\bcount\s*\(",
    "has_avg": r"(?i)\bavg\s*\(",
    "has_sum": r"(?i)\bsum\s*\(",
    "has_max": r"(?i)\bmax\s*\(",
    "has_min": r"(?i)\bmin\s*\(",
    "has_row_number": r"(?i)\brow_number\s*\(",
    "has_join": r"(?i)\s\bjoin\s",
    "has_group_by": r"(?i)\bgroup\s+by\s",
    "has_having": r"(?i)\bhaving\s",
    "has_order_by": r"(?i)\border\s+by\s",
}

FEATURE_FLAGS = tuple(FEATURE_PATTERNS)
TEMPLATE_FLAGS = tuple(TEMPLATE_PATTERNS)

# Words that start the name of a table, in default mode with white space on both sides.
NAME_STARTS = ("join", "from")
# Words that can't be a table's name in default mode: those that only need white space after them,
# and those that need it on both sides.
SKIPPED_BEFORE_SPACE = ("group by", "where", "limit", "order by", "having", "right", "left", "inner", "union", "select", "full", "and")
SKIPPED_BETWEEN_SPACES = ("on", "as")

INVALID_TABLES = "scrapping invalid"
MAX_STORED_CHARS = 65000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_sql(text: Column | str, banner: str = EDITOR_BANNER) -> Column:
    """Remove every occurrence of the editor banner, then lower-case; NULL stays NULL."""
    return F.lower(F.replace(_col(text), F.lit(banner), F.lit("")))


def normalize_sql(text: Column | str) -> Column:
    """Cleaned text with each run of Unicode white space made one space, trimmed."""
    squeezed = F.regexp_replace(clean_sql(text), F.lit(f"(?U){UNICODE_SPACE}+"), F.lit(" "))
    return F.trim(squeezed)


def feature_flags(text: Column | str, strict: bool = False) -> list[Column]:
    """The 11 SQL feature flags of ``text``; NULL text gives false."""
    patterns = STRICT_FEATURE_PATTERNS if strict else FEATURE_PATTERNS
    t = _col(text)
    return [F.coalesce(t.rlike(p), F.lit(False)).alias(name) for name, p in patterns.items()]


def template_flags(text: Column | str) -> list[Column]:
    """has_params and has_jinja_template of dataset SQL; NULL text gives false."""
    t = _col(text)
    return [F.coalesce(t.rlike(p), F.lit(False)).alias(name) for name, p in TEMPLATE_PATTERNS.items()]


def referenced_names(clean_text: Column | str) -> Column:
    """Table names a cleaned SQL text names, in default mode, as an array.

    Each FROM or JOIN with white space on both sides starts a segment; a
    fixed set of keywords is blanked; a segment's candidate is its first token
    delimited by space, tab, CR or LF; candidates with '(', ')' or '*' are
    dropped and '--' is deleted from the rest.  The result is NULL when some
    segment has no token (an unparsable text).  Names keep first-seen order
    without repeats.  This is a pattern-based scan, not a SQL parser: it keeps
    a trailing ',' or ';', misses comma joins and cuts names that end in a
    blanked keyword.
    """
    ws, either = UNICODE_SPACE, "|".join
    after_start = F.split(_col(clean_text), f"(?U){ws}(?:{either(NAME_STARTS)}){ws}", -1)
    skipped = f"(?U)(?:{either(SKIPPED_BEFORE_SPACE)}|{ws}(?:{either(SKIPPED_BETWEEN_SPACES)})){ws}"

    def candidate(part: Column) -> Column:
        # the white space before the next FROM or JOIN ends this part's last word
        return F.regexp_extract(F.regexp_replace(part, skipped, " "), r"^[ \t\r\n]*([^ \t\r\n]+)", 1)

    parts = F.slice(after_start, 2, F.greatest(F.size(after_start) - 1, F.lit(0)))
    found = F.transform(parts, lambda part, i: candidate(F.when(i < F.size(parts) - 1, F.concat(part, F.lit(" "))).otherwise(part)))
    names = F.transform(F.filter(found, lambda name: ~name.rlike(r"[()*]")), lambda name: F.replace(name, F.lit("--"), F.lit("")))
    return F.when(F.array_contains(found, ""), F.lit(None)).otherwise(F.array_distinct(names))


def lineage_names(clean_text: Column | str) -> Column:
    """``referenced_names`` as lineage counts them: an unparsable text, or one whose only name is empty, has none."""
    names = referenced_names(clean_text)
    return F.when(names.isNull() | (names == F.array(F.lit(""))), F.array().cast("array<string>")).otherwise(names)


def referenced_tables(clean_text: Column | str) -> Column:
    """Names joined by '; ' ('' when none, 'scrapping invalid' when unparsable).

    NULL text names no table and gives ''.
    """
    names = referenced_names(clean_text)
    joined = F.when(names.isNull(), F.lit(INVALID_TABLES)).otherwise(F.array_join(names, "; "))
    return F.when(_col(clean_text).isNull(), F.lit("")).otherwise(joined)


def names_in_text(tables: Column | str, clean_text: Column | str) -> Column:
    """True when every '; '-separated part of ``tables`` occurs in the text ('' always does)."""
    text = F.coalesce(_col(clean_text), F.lit(""))
    return F.forall(F.split(_col(tables), "; "), lambda part: F.instr(text, part) > 0)


def truncate_stored(text: Column | str) -> Column:
    """Cut text to the 65,000 characters a stored text column holds."""
    return F.substring(_col(text), 1, MAX_STORED_CHARS)


# Strict extraction: whole words FROM / JOIN in any case, then the maximal run
# of identifier characters and double-quoted parts after optional white space.
# The name is only looked at, not consumed, as it may be such a word itself.
STRICT_NAME_PATTERN = r'(?iU)\b(?:from|join)\b(?=\s*((?:[\w$.]|"[^"]*")+))'


def strict_names(text: Column | str) -> Column:
    """Names after FROM / JOIN (strict mode), lower-cased, quotes removed, distinct in order."""
    found = F.regexp_extract_all(_col(text), F.lit(STRICT_NAME_PATTERN), 1)
    return F.array_distinct(F.transform(found, lambda n: F.replace(F.lower(n), F.lit('"'), F.lit(""))))


def split_names(tables: Column | str) -> Column:
    """Mined names of a stored ``tables`` value; '' and 'scrapping invalid' give none."""
    t = _col(tables)
    return F.when((t == F.lit("")) | (t == F.lit(INVALID_TABLES)) | t.isNull(), F.array().cast("array<string>")) \
        .otherwise(F.split(t, "; "))
