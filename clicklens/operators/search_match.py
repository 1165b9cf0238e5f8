"""What a search asked for, compared with the item that was clicked.

Items list their categories and properties as ids divided by ``;``. A search is a list
of entries ``category:property,property``, also divided by ``;``. Ids are compared as
text, each counts once, and ``-1`` stands for none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_ids(texts: Column) -> Column:
    """The distinct ids of an array of texts, without white space around them, empty ones and ``-1``."""
    trimmed = F.transform(texts, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(trimmed, lambda x: ~x.isin("", "-1")))


def search_categories(search: Column) -> Column:
    return distinct_ids(F.transform(F.split(search, ";"), lambda entry: F.substring_index(entry, ":", 1)))


def search_properties(search: Column) -> Column:
    # What follows the first colon of an entry; nothing if it has none.
    listed = F.transform(F.split(search, ";"), lambda entry: F.regexp_extract(entry, r"(?s)^[^:]*:(.*)$", 1))
    return distinct_ids(F.flatten(F.transform(listed, lambda x: F.split(x, ","))))


def match_counts(clicks: DataFrame) -> DataFrame:
    """Per click: how many categories and properties its item has, its search asked for, and both have.

    A count is NULL if a column that it needs is NULL. No rows are shuffled.
    """
    search = F.col("predict_category_property")
    counts = []
    for kind, item, asked in (("categories", "item_category_list", search_categories(search)),
                              ("properties", "item_property_list", search_properties(search))):
        has = distinct_ids(F.split(F.col(item), ";"))
        counts += [F.array_size(ids).cast("long").alias(f"{part}_{kind}")
                   for part, ids in (("item", has), ("query", asked), ("matched", F.array_intersect(has, asked)))]
    return clicks.select("instance_id", *counts)
