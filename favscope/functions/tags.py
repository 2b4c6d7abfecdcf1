"""Tag text of posts.

``tag_string`` holds tag names separated by one space. Tokens are taken
exactly as written: no trimming or case folding, and doubled, leading or
trailing spaces give empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose appearance anywhere in the tag text keeps a post out of the curation.
DEFAULT_BLOCKLIST = ("humor", "meme", "comic")


def tokenize(tag_string: Column) -> Column:
    """Split at every single space, keeping empty tokens (``''`` gives ``['']``)."""
    return F.split(tag_string, " ", -1)


def count_tags(tag_string: Column) -> Column:
    """Spaces plus one, on the raw text: every U+0020 counts, unknown tags too."""
    return (F.length(tag_string) - F.length(F.replace(tag_string, F.lit(" "), F.lit("")))).cast("long") + F.lit(1)


def contains_any(text: Column, words) -> Column:
    """True where ``text`` holds one of ``words`` as a case-sensitive substring."""
    cond = F.lit(False)
    for word in words:
        cond = cond | F.contains(text, F.lit(word))
    return cond
