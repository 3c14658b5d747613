"""Turn a client label as sent on the topic (an HTML anchor) into its visible text.

The cleaning is done with JVM expressions only: a regular expression strips tags, the
HTML entity decoder that ships with Spark (Apache Commons Text) decodes entities once,
and a second expression collapses white space.
"""

from __future__ import annotations

import json
from functools import cache
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tag is `<` or `</` followed by a letter, up to the next `>` that is not inside a
# quoted attribute value; only a quote right after `=` opens one. Possessive quantifiers keep
# the match linear. A `<` that starts no tag (as in `I <3 U`) is left alone.
TAG_PATTERN = r"""</?[A-Za-z](?:[^>=]++|=(?:\s*+(?:"[^"]*+"|'[^']*+'))?+)*+>"""

# White space for collapsing: Java's \s, the next-line character and Unicode's separators, such as no-break and wide spaces.
WHITESPACE_RUN = r"[\s\x85\p{Z}]+"

# A named entity; the name alone is captured.
NAMED_ENTITY = "&([A-Za-z][A-Za-z0-9]*);"


@cache
def _later_names() -> str:
    """JSON map of the entity names that came after HTML 4, each with its characters as numeric entities."""
    later = {name[:-1]: text for name, text in html5.items() if name.endswith(";") and name[:-1] not in name2codepoint}
    return json.dumps({name: "".join(f"&#{ord(c)};" for c in text) for name, text in later.items()})


def clean_client_label(label: Column | str) -> Column:
    """Visible text of an HTML client label: tags removed, entities decoded once, spaces collapsed.

    The decoder knows the names of HTML 4; later ones, such as `&apos;`, are rewritten to numbers for it first. In
    `&amp;apos;` that finds only `&amp;`, so nothing is decoded twice.
    The decoder is only called on values that contain `&`, and the tag pattern only on
    values that contain `<`, so plain labels such as `web` pass through untouched.
    """
    s = F.col(label) if isinstance(label, str) else label
    untagged = F.when(s.contains("<"), F.regexp_replace(s, TAG_PATTERN, "")).otherwise(s)
    known = F.from_json(F.lit(_later_names()), "map<string,string>")
    names = F.array_distinct(F.regexp_extract_all(untagged, F.lit(NAMED_ENTITY), F.lit(1)))
    numbered = F.aggregate(names, untagged, lambda text, name: F.coalesce(
        F.replace(text, F.concat(F.lit("&"), name, F.lit(";")), F.try_element_at(known, name)), text))
    # The decoder gives null for a number that is no character; such a label stays as sent.
    decoded = F.when(untagged.contains("&"), F.coalesce(_unescape(numbered), untagged)).otherwise(untagged)
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(
        F.trim(F.regexp_replace(decoded, WHITESPACE_RUN, " "))
    )


def _unescape(c: Column) -> Column:
    return F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        c,
    )
