"""Text expressions for posts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cleaning steps, in order, as (pattern, replacement). Java's \s is exactly space, tab, newline,
# vertical tab, form feed and carriage return, and \w is ASCII letters, digits and '_'.
CLEANING_STEPS = [
    (r"http\S+", ""),         # links: 'http' and the run of non-whitespace after it
    (r"@\w+", ""),            # mentions
    (r"#", ""),               # hash signs (the hashtag word stays)
    (r"[^a-zA-Z0-9\s]", ""),  # everything but ASCII letters, digits and whitespace
    (r"^ +| +$", ""),         # leading and trailing U+0020 spaces only
]


def clean_text(text: Column) -> Column:
    """Normalise post text for scoring: lower case, no links, mentions, hash signs or symbols.

    Non-ASCII letters are removed, hashtag words are kept, and inner doubled spaces and newlines
    stay. Null text gives null.
    """
    out = F.lower(text)
    for pattern, replacement in CLEANING_STEPS:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes to text, replacing invalid byte sequences with U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def first_chars(text: Column, n: int) -> Column:
    """The first ``n`` characters (Unicode code points) of ``text``."""
    return F.substring(text, 1, n)


def topic_name(name: Column) -> Column:
    """A team name as a topic name: spaces become '_'."""
    return F.replace(name, F.lit(" "), F.lit("_"))


def scored_topic(topic: Column) -> Column:
    """The topic a raw topic's scored posts are published to."""
    return F.concat(F.lit("cleaned_"), topic_name(topic))


def strip_scored_prefix(topic: Column) -> Column:
    """A scored topic's team topic: one leading 'cleaned_' removed."""
    return F.regexp_replace(topic, r"^cleaned_", "")
