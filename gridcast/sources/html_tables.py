"""Extraction of table rows from stored HTML pages with built-in regular expressions.

Once tables within the wanted one are reduced to their text, patterns find its
rows and cells, which keeps the whole extraction inside the JVM; no HTML parser
runs per row.
"""

from __future__ import annotations

import re
from html.entities import name2codepoint
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of named references; blanks that do not break count as plain blanks.
_NAMED = {**{name: chr(code) for name, code in name2codepoint.items()}, "apos": "'", "nbsp": " "}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_table_with_class(html, css_class: str) -> Column:
    """The first ``<table>`` element whose class list contains ``css_class``, inside another table or not; null when none.

    Tables within it are replaced by their text, so every row and cell left is its own.
    """
    name = rf"(?:[^\"']*\s)?{re.escape(css_class)}(?:\s[^\"']*)?"
    onwards = F.regexp_extract(_col(html), rf"(?is)<table\b(?=[^>]*\sclass\s*=\s*[\"']{name}[\"'])[^>]*>.*", 0)
    pieces = F.split(onwards, r"(?i)(?=<table\b)|(?<=</table>)")
    nothing = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"), F.lit(False).alias("complete"))

    def add(done: Column, piece: Column) -> Column:
        depth = done["depth"] + F.lower(piece).startswith("<table").cast("int")
        after = depth - F.lower(piece).endswith("</table>").cast("int")
        text = F.concat(done["text"], F.when(depth > 1, F.regexp_replace(piece, "<[^>]*>", "")).otherwise(piece))
        return F.when(done["complete"], done).otherwise(
            F.struct(after.alias("depth"), text.alias("text"), (after == 0).alias("complete")))

    return F.aggregate(pieces, nothing, add, lambda done: F.when(done["complete"] & (onwards != ""), done["text"]))


def tbody_rows(table) -> Column:
    """The ``<tr>`` contents inside the table's ``<tbody>``."""
    body = F.regexp_extract(_col(table), r"(?is)<tbody\b[^>]*>(.*?)</tbody>", 1)
    return F.regexp_extract_all(body, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr>"), 1)


def row_cells(row) -> Column:
    """The ``<td>`` contents of one row."""
    return F.regexp_extract_all(_col(row), F.lit(r"(?is)<td\b[^>]*>(.*?)</td>"), 1)


def _character(reference: Column) -> Column:
    """The character of a reference such as ``&uuml;``, ``&#252;`` or ``&#xFC;``; unknown ones stay as they are."""
    name = F.regexp_extract(reference, "^&(.*);$", 1)
    digits = F.regexp_extract(name, "^#[xX]?(.*)$", 1)
    code = F.when(name.rlike("^#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
    valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    numbered = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
    named = F.create_map(*[F.lit(x) for x in chain.from_iterable(_NAMED.items())])
    return F.coalesce(F.when(name.startswith("#"), numbered).otherwise(F.try_element_at(named, name)), reference)


def cell_text(cell) -> Column:
    """Cell text: tags removed, entities decoded, surrounding white space stripped."""
    text = F.regexp_replace(_col(cell), r"<[^>]*>", "")
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(r"&(?!amp;)(?:#[0-9]{1,8}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z0-9]+);"), 0))
    text = F.aggregate(found, text, lambda done, reference: F.replace(done, reference, _character(reference)))
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))  # last, as what it yields is no reference
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
