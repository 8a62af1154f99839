"""Class-rank tables from stored ranking pages, parsed with native regex and
array functions (JVM-side, no Python per row).

Per page, the first ``<table>`` whose header text (lower case) contains '247'
and 'school' or 'team' is the rank table. Columns are picked by header: the
first containing school or team, and those containing 247, rivals and on3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regular expressions over page markup (case-insensitive, dot matches newline).
TABLE_RE = r"(?is)<table[^>]*>(.*?)</table>"
ROW_RE = r"(?is)<tr[^>]*>(.*?)</tr>"
HEADER_CELL_RE = r"(?is)<th[^>]*>(.*?)</th>"
# Rows may name the team in a header cell, so both kinds of cells count, in order.
CELL_RE = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>"
DATA_CELL_RE = r"(?is)<td\b"
TAG_RE = r"(?s)<[^>]*>"
FOOTNOTE_RE = r"\[[^\]]*\]"
LEADING_DIGITS_RE = r"^([0-9]+)"
# Character entities decoded in cell text.
ENTITIES = {"&nbsp;": " ", "&amp;": "&", "&#39;": "'", "&quot;": '"'}


def cell_text(c: Column) -> Column:
    """Visible text of a cell: tags removed, a few entities decoded, and no white space around it."""
    t = F.regexp_replace(c, TAG_RE, "")
    for ent, ch in ENTITIES.items():
        t = F.replace(t, F.lit(ent), F.lit(ch))
    return F.regexp_replace(t, r"^\s+|\s+$", "")


def leading_rank(c: Column) -> Column:
    """The leading run of digits of the trimmed text as an integer, else NULL."""
    digits = F.regexp_extract(c, LEADING_DIGITS_RE, 1)
    return F.when(digits != "", digits.cast("int"))


def _headers(table: Column) -> Column:
    return F.transform(F.regexp_extract_all(table, F.lit(HEADER_CELL_RE), F.lit(1)),
                       lambda h: F.lower(cell_text(h)))


def with_rank_table(pages: DataFrame) -> DataFrame:
    """Add ``_table`` (the rank table's markup, NULL when absent) and ``_headers``."""
    tables = F.transform(F.regexp_extract_all("html", F.lit(TABLE_RE), F.lit(1)),
                         lambda t: F.struct(t.alias("t"), F.array_join(_headers(t), " ").alias("h")))
    picked = F.filter(tables, lambda x: x["h"].contains("247")
                      & (x["h"].contains("school") | x["h"].contains("team")))
    p = pages.withColumn("_table", F.try_element_at(picked, F.lit(1))["t"])
    return p.withColumn("_headers", _headers(F.col("_table")))


def pages_without_rank_table(pages: DataFrame) -> DataFrame:
    """Pages that carry no rank table, for the extraction report."""
    return with_rank_table(pages).filter(F.col("_table").isNull()).select("page_id", "season", "url")


def extract_rank_table(pages: DataFrame) -> DataFrame:
    """One row per page and team name with its 247, Rivals and On3 ranks.

    Names lose bracketed footnotes and surrounding blanks; a rank is the
    cell's leading digits, else NULL. Rows with an empty name or no 247 rank
    are dropped; a name repeated on one page keeps its first row. Case is kept
    and no aliases are applied.
    """
    p = with_rank_table(pages).filter(F.col("_table").isNotNull())

    def idx(pred) -> Column:
        return F.array_position(F.transform("_headers", pred), F.lit(True)).cast("int")

    p = p.select(
        "page_id", "season",
        idx(lambda h: h.contains("school") | h.contains("team")).alias("_i_name"),
        idx(lambda h: h.contains("247")).alias("_i_247"),
        idx(lambda h: h.contains("rivals")).alias("_i_rivals"),
        idx(lambda h: h.contains("on3")).alias("_i_on3"),
        F.posexplode(F.regexp_extract_all("_table", F.lit(ROW_RE), F.lit(1))).alias("_pos", "_row"))
    r = p.withColumn("_cells", F.regexp_extract_all("_row", F.lit(CELL_RE), F.lit(1))).filter(
        F.col("_row").rlike(DATA_CELL_RE))

    def cell(i: str) -> Column:
        return F.when(F.col(i) > 0, cell_text(F.try_element_at("_cells", F.col(i))))

    r = r.select(
        "page_id", "season", "_pos",
        F.regexp_replace(F.regexp_replace(cell("_i_name"), FOOTNOTE_RE, ""), r"^\s+|\s+$", "").alias("team"),
        leading_rank(cell("_i_247")).alias("rank_247"),
        leading_rank(cell("_i_rivals")).alias("rank_rivals"),
        leading_rank(cell("_i_on3")).alias("rank_on3"))
    r = r.filter(F.col("team").isNotNull() & (F.col("team") != "") & F.col("rank_247").isNotNull())
    first = r.groupBy("page_id", "team").agg(
        F.min(F.struct("_pos", "season", "rank_247", "rank_rivals", "rank_on3")).alias("_f"))
    return first.select("page_id", F.col("_f.season").alias("season"), "team",
                        F.col("_f.rank_247").alias("rank_247"), F.col("_f.rank_rivals").alias("rank_rivals"),
                        F.col("_f.rank_on3").alias("rank_on3"))
