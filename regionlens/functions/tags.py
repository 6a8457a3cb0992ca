"""Hashtag expressions over arrays of lower-cased tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic terms matched as literal substrings of lower-cased tags.
DEFAULT_TOPIC_TERMS = ("covid", "corona")


def lowered_tags(hashtags: Column) -> Column:
    """Texts of an array<struct<text>> lower-cased, in order, repeats kept.

    NULL elements and NULL texts are skipped; a NULL array gives an empty one."""
    texts = F.transform(hashtags, lambda h: F.lower(h["text"]))
    return F.coalesce(F.filter(texts, lambda t: t.isNotNull()), F.array().cast("array<string>"))


def is_topic(tag: Column, terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> Column:
    """True when the tag contains any term as a literal substring."""
    if not terms:
        return F.lit(False)
    test = None
    for term in terms:
        hit = F.contains(tag, F.lit(term.lower()))
        test = hit if test is None else (test | hit)
    return F.coalesce(test, F.lit(False))


def has_topic(tags: Column, terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> Column:
    """True when any tag of the array is a topic tag."""
    return F.exists(tags, lambda t: is_topic(t, terms))


def topic_tag_count(tags: Column, terms: Sequence[str] = DEFAULT_TOPIC_TERMS) -> Column:
    """Number of topic tags in the array, repeats counted."""
    return F.size(F.filter(tags, lambda t: is_topic(t, terms)))
