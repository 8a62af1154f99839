"""Find the team behind a name as some feed writes it."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Whole words that feeds shorten, with the word in full.
ALIASES = {"St.": "State"}


def conformed(name: Column, aliases: Mapping[str, str] = ALIASES) -> Column:
    """The name without outer white space and with aliases replaced where they stand between blanks or at an end."""
    name = F.regexp_replace(name, r"^\s+|\s+$", "")
    for alias, full in aliases.items():
        word = r"(?<!\S)" + re.sub(r"([^\w\s])", r"\\\1", alias) + r"(?!\S)"
        name = F.regexp_replace(name, word, re.sub(r"([\\$])", r"\\\1", full))
    return name


def resolve_names(names: DataFrame, schools: DataFrame, aliases: Mapping[str, str] = ALIASES) -> DataFrame:
    """Each row of ``names`` (column name) with team_id and status.

    ``schools`` has the columns school and team_id. A name matches the schools
    equal to it ('exact'), else those equal to it once both are conformed
    ('alias'). Schools with more than one id make it 'ambiguous'; without any
    it is 'unknown'. Case and accents matter.
    """
    def ids(school: Column, way: str) -> DataFrame:
        return schools.select(school.alias(way), "team_id").groupBy(way).agg(
            F.struct(F.min("team_id").alias("low"), F.max("team_id").alias("high")).alias(f"{way}_ids"))

    found = (names.withColumn("alias", conformed(F.col("name"), aliases))
             .join(ids(F.col("school"), "exact"), F.col("name") == F.col("exact"), "left")
             .join(ids(conformed(F.col("school"), aliases), "alias"), "alias", "left")
             .withColumn("ids", F.coalesce("exact_ids", "alias_ids")))
    one = F.col("ids.low") == F.col("ids.high")
    status = (F.when(F.col("ids").isNull(), "unknown").when(~one, "ambiguous")
              .when(F.col("exact_ids").isNotNull(), "exact").otherwise("alias"))
    return found.select(*names.columns, F.when(one, F.col("ids.low")).alias("team_id"), status.alias("status"))
