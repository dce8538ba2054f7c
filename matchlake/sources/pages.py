"""Stored fetches: which pages count, and which fetch of a key to use.

A fetch succeeds when its status is 200 and its body is neither NULL nor
empty.  When one request was stored several times, jobs pick the earliest or
the latest successful fetch per key.  The choice is made on a narrow
projection (ids and times, no bodies) with a partial aggregate, so hot keys
are combined map-side and no page body is shuffled to pick it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_COLUMNS = ("page_id", "url", "kind", "params", "status", "body", "fetched_at")


def is_success(status: Column | str = "status", body: Column | str = "body") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    body = F.col(body) if isinstance(body, str) else body
    return F.coalesce((status == 200) & body.isNotNull() & (body != ""), F.lit(False))


def of_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Pages of one kind; the filter reaches the Parquet scan."""
    return pages.filter(F.col("kind") == kind)


def successful(pages: DataFrame, kind: str | None = None) -> DataFrame:
    if kind is not None:
        pages = of_kind(pages, kind)
    return pages.filter(is_success())


def _order_key(latest: bool) -> Column:
    # Ties on time go to the higher page id for the latest fetch and to the
    # lower one for the earliest.
    return F.struct(F.col("fetched_at"), F.col("page_id"))


def chosen_fetch(pages: DataFrame, keys: list[Column | str], latest: bool,
                 only_successful: bool = True) -> DataFrame:
    """One row per key: ``key columns..., page_id`` of the chosen fetch.

    ``keys`` are column expressions over the pages table (for example
    ``params['season']``).  The result carries ``ok``, whether that fetch
    succeeded, which matters when ``only_successful`` is false.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = [f"k{i}" for i in range(len(cols))]
    narrow = pages.select(*[c.alias(n) for c, n in zip(cols, names)],
                          "page_id", "fetched_at", is_success().alias("ok"))
    if only_successful:
        narrow = narrow.filter("ok")
    order = _order_key(latest)
    pick = F.max_by if latest else F.min_by
    chosen = narrow.groupBy(*names).agg(
        pick(F.struct("page_id", "ok"), order).alias("c"))
    return chosen.select(*names, "c.page_id", "c.ok")


def chosen_pages(pages: DataFrame, keys: list[Column | str], latest: bool) -> DataFrame:
    """The successful page rows chosen per key (earliest or latest fetch)."""
    chosen = chosen_fetch(pages, keys, latest).select("page_id")
    return pages.join(chosen, "page_id", "left_semi")
