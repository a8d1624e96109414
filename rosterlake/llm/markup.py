"""Extract language signals from a web page: visible text, declared language and URL host."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML comments, code and boilerplate elements. An unclosed one matches to the end of the input.
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)[\s>].*?(?:</\1\s*>|\z)"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*>|&#?\w+;"
_ROOT_LANGUAGE_PATTERN = r"""(?i)<html(?:\s[^<>]*?)?[\s:]lang\s*=\s*["']?([\w-]+)"""
_META_LANGUAGE_PATTERN = (
    r"""(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*[^/?#:\s.])"


def extract_visible_text(html: Column) -> Column:
    """Return the page text, replacing each boilerplate element, tag and entity with a space."""
    return F.regexp_replace(
        html, f"{_BOILERPLATE_PATTERN}|{_TAG_OR_ENTITY_PATTERN}", " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the root element's language tag, falling back to a ``meta`` header, then null."""
    return F.coalesce(
        _regexp_extract_or_null(html, _ROOT_LANGUAGE_PATTERN),
        _regexp_extract_or_null(html, _META_LANGUAGE_PATTERN),
    )


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase hostname, or null if it has none."""
    return F.lower(_regexp_extract_or_null(url, _HOST_PATTERN))


def extract_primary_language(tag: Column) -> Column:
    """Return the lowercase primary subtag (``en`` for ``en-GB``), or null if there is none."""
    return F.lower(_regexp_extract_or_null(tag.cast("string"), r"^\s*([A-Za-z]+)"))


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
