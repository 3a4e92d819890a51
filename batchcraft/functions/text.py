"""Text normalization and tokenization shared by all text jobs.

Post text is the HTML body with every run from '<' to the next '>' replaced by one
space and five character entities decoded. A token is a maximal run of Unicode
letters or digits (general categories L and N) in the NFC-normalized, lower-cased
text. Everything runs inside the JVM: regular expressions for tags and tokens, and
ICU's composer (shipped with Spark) for NFC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of Unicode letters (L) or digits (N).
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Markup: a run from '<' to the next '>'.
TAG_PATTERN = r"<[^>]*>"

# The character entities decoded in post text, as (entity, character). '&amp;' comes
# last so that an escaped entity such as '&amp;lt;' decodes once, to '&lt;'.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def nfc(col: Column) -> Column:
    """Unicode NFC normalization, evaluated in the JVM by ICU's canonical composer."""
    composed = F.call_function("java_method", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), col, F.lit(False))
    return F.when(col.isNotNull(), composed)


def strip_markup(col: Column) -> Column:
    """Replace markup runs by one space and decode the five character entities."""
    out = F.regexp_replace(col, F.lit(TAG_PATTERN), F.lit(" "))
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    return out


def normalize_text(col: Column) -> Column:
    """NFC-normalize, then lower-case."""
    return F.lower(nfc(col))


def post_text(body: Column) -> Column:
    """The normalized, lower-cased text of an HTML post body."""
    return normalize_text(strip_markup(body))


def tokenize(text: Column) -> Column:
    """array<string> of the tokens of already-normalized text, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def post_tokens(body: Column) -> Column:
    """Tokens of an HTML post body."""
    return tokenize(post_text(body))


def adjacent_pairs(tokens: Column, distance: int = 1) -> Column:
    """array<struct<first,second>> of tokens `distance` positions apart, in order."""
    n = F.size(tokens)
    return F.when(
        n > distance,
        F.zip_with(
            F.slice(tokens, 1, n - distance),
            F.slice(tokens, distance + 1, n - distance),
            lambda a, b: F.struct(a.alias("first"), b.alias("second")),
        ),
    ).otherwise(F.array().cast("array<struct<first:string,second:string>>"))


def tag_list(tags: Column) -> Column:
    """Lower-cased tag names written between '<' and '>', in written order (repeats kept)."""
    return F.transform(F.regexp_extract_all(tags, F.lit(r"<([^<>]*)>"), F.lit(1)), lambda t: F.lower(t))


def tag_set(tags: Column) -> Column:
    """Distinct lower-cased tag names of a tags string; empty for null."""
    return F.coalesce(F.array_distinct(tag_list(tags)), F.array().cast("array<string>"))
