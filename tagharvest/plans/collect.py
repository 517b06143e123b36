"""The collect job: archived posts to landing rows.

For each keyword it keeps the posts labelled with the requested language, created on or
after the run date (and after an optional id bound), that carry the keyword as a hashtag;
caps them at the newest ``cap`` ids per keyword; flattens post and author fields; tags the
keyword; binds the ten-column landing schema; and appends to landing.  All keywords are
matched in one scan and capped in one plan, and no row passes through the driver.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tagharvest import config, schemas
from tagharvest.functions import hashtags as H
from tagharvest.operators import transforms
from tagharvest.operators.matching import latest_matches
from tagharvest.operators.search import top_n_per_group
from tagharvest.session import get_session
from tagharvest.sources import storage


def flat_payload(raw: DataFrame) -> dict:
    """The nine flat landing columns, keyed by name, as a payload for the match step."""
    cols = transforms.flatten_columns(raw)
    return dict(zip(schemas.FLAT_COLUMNS, cols))


def collect_posts(
    posts: DataFrame,
    keywords: Iterable[str] = config.HEALTH_KEYWORDS,
    lang: str = config.DEFAULT_LANG,
    since: _dt.date | str | None = None,
    since_id: int | None = None,
    cap: int = config.DEFAULT_CAP,
    landing: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Landing rows for ``keywords``; appended to ``landing`` when a path is given.

    Returns the collect plan as a DataFrame (landing itself also holds earlier runs' rows).
    """
    keywords = [H.normalize_keyword(k) for k in keywords]
    payload = flat_payload(posts)
    matches = latest_matches(posts, payload, keywords, lang, since, since_id)
    capped = top_n_per_group(matches, ["hashtag"], cap)
    rows = schemas.conform_schema(capped.select(*schemas.FLAT_COLUMNS, "hashtag"), schemas.LANDING)
    if landing is not None:
        storage.write_landing(rows, landing, files=files)
    return rows


def collect_keyword_run(
    posts: DataFrame,
    keyword: str,
    run_date: _dt.date | str | None = None,
    landing: str | None = None,
    lang: str = config.DEFAULT_LANG,
    cap: int = config.DEFAULT_CAP,
    since_id: int | None = None,
) -> DataFrame:
    """One keyword from one run date, or above one post id, as the scheduler calls the job."""
    return collect_posts(posts, [H.normalize_keyword(keyword)], lang=lang, since=run_date, since_id=since_id, cap=cap, landing=landing)


def main(argv: list[str] | None = None) -> int:
    """``python -m tagharvest.plans.collect KEYWORD [RUN_DATE] [--since-id ID] --archive PATH --landing PATH``."""
    parser = argparse.ArgumentParser(description="Collect one keyword from a run date or post id on into landing.")
    parser.add_argument("keyword")
    parser.add_argument("run_date", type=_dt.date.fromisoformat, nargs="?")
    parser.add_argument("--since-id", type=int, help="collect only posts with a higher id")
    parser.add_argument("--archive", required=True, help="Parquet archive of raw posts")
    parser.add_argument("--landing", required=True, help="landing dataset to append to")
    parser.add_argument("--lang", default=config.DEFAULT_LANG)
    parser.add_argument("--cap", type=int, default=config.DEFAULT_CAP)
    args = parser.parse_args(argv)
    if args.run_date is None and args.since_id is None:
        parser.error("give a run date or --since-id")
    keyword = H.normalize_keyword(args.keyword)
    spark = get_session(f"collect-{keyword}")
    posts = storage.read_posts(spark, args.archive)
    collect_keyword_run(posts, keyword, args.run_date, landing=args.landing, lang=args.lang, cap=args.cap, since_id=args.since_id)
    return 0


if __name__ == "__main__":
    sys.exit(main())
