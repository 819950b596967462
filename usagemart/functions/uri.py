"""Connection-URI expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a masked password reads as in a stored URI.
PASSWORD_MASK = "XXXXXXXXXX"

# scheme://user:password@host...: the password runs from the first ':' after
# '://' to the last '@'.
_URI_PARTS = r"^(.*?://[^:]*:)(.*)(@[^@]*)$"


def uri_password(uri: Column | str) -> Column:
    """The password embedded in a URI, or NULL when there is none."""
    u = F.col(uri) if isinstance(uri, str) else uri
    return F.when(u.rlike("(?s)" + _URI_PARTS), F.regexp_extract(u, "(?s)" + _URI_PARTS, 2))


def has_password(uri: Column | str) -> Column:
    """A non-empty password that is not already the mask."""
    p = uri_password(uri)
    return F.coalesce((F.length(p) > 0) & (p != F.lit(PASSWORD_MASK)), F.lit(False))


def mask_uri(uri: Column | str) -> Column:
    """The URI with a non-empty password replaced by the mask; unchanged otherwise."""
    u = F.col(uri) if isinstance(uri, str) else uri
    p = uri_password(u)
    masked = F.regexp_replace(u, "(?s)" + _URI_PARTS, "$1" + PASSWORD_MASK + "$3")
    return F.when(F.length(p) > 0, masked).otherwise(u)
