"""Main text of web pages, by the containers that the pages of a host agree on.

Each page's containers are scored by the prose in them, and each page votes for the path of its
best one: the tags and classes down to it, without digits.  Pages of a host come from few
templates, so the paths with most votes tell where articles stand, also on pages where adverts or
notices outweigh a short article.  All pages are then read again by these paths.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.html_blocks import Page
from tripyard.llm.skew import join_lookup
from tripyard.llm.tables import read_table, stored

#: Part of a host's votes that a path needs; at most ten paths of a host can have it.
SHARE = 0.1


def host_paths(pages: DataFrame, share: float = SHARE) -> DataFrame:
    """For each non-null host of ``pages`` (host, html): its pages (count) and the paths of containers
    that got at least ``share`` of their votes, most votes first."""
    @F.pandas_udf("string")
    def voted(html: pd.Series) -> pd.Series:
        found = map(Page, html.fillna(""))
        return pd.Series([p.path_text(p.best()) if p.blocks else None for p in found], dtype=object)

    votes = stored(
        pages.where(F.col("host").isNotNull()).select("host", voted("html").alias("path"))
        .groupBy("host", "path").agg(F.count("*").alias("votes")), "container_votes")
    hosts = votes.groupBy("host").agg(F.sum("votes").alias("count"), F.sum(F.when(F.col("path").isNotNull(), F.col("votes"))).alias("cast_votes"))
    won = votes.where(F.col("path").isNotNull()).join(hosts, "host").where(F.col("votes") >= share * F.col("cast_votes"))
    paths = won.groupBy("host").agg(F.transform(
        F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("less"), "path"))), lambda w: w["path"]).alias("paths"))
    return stored(hosts.drop("cast_votes").join(paths, "host", "left"), "host_paths")


def extract_main_text(pages: DataFrame, share: float = SHARE) -> DataFrame:
    """page_id, url and main ``text`` of each row of ``pages`` (page_id, url, html, ...), with its code
    points in ``n_chars``.

    The text has a line per block of the article, with single spaces, and is empty if there is
    none or the html is null.  Menus, page headers and ends, side columns, notices, adverts, forms,
    scripts and comments are left out.  Pages without a host go by their own best container.
    """
    host = F.lower(F.regexp_extract(F.col("url"), r"://([^/?#]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))

    @F.pandas_udf("string")
    def text(html: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([Page(h or "").text_by([] if p is None else list(p)) for h, p in zip(html, paths)], dtype=object)

    found = join_lookup(pages, host_paths(pages, share), "host")
    return found.select("page_id", "url", text("html", "paths").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def extract_main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))
