"""Tokenizers.

Both tokenizers split at every single space, the way a Java
``String.split(" ")`` does: leading and interior empty tokens are kept,
trailing empty tokens are dropped, the empty string gives one empty token
and a string of spaces gives none. Nothing is lower-cased, stemmed or
stripped, so CR, tabs, punctuation and any Unicode stay inside tokens.

* index mode first turns every LF into a space (words never span lines);
* classifier mode splits the raw text, so ``"hi\\n\\nbuy"`` is one token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_split(text: Column) -> Column:
    """``array<string>`` of ``text`` split at single spaces; null stays null."""
    trimmed = F.rtrim(text)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def index_tokens(text: Column) -> Column:
    """Index-mode words: LF becomes a space, then :func:`space_split`."""
    return space_split(F.translate(text, "\n", " "))


def classifier_tokens(text: Column) -> Column:
    """Classifier-mode tokens: :func:`space_split` of the raw text."""
    return space_split(text)
