"""Cached plain-Python answers per data set folder."""

from __future__ import annotations

import functools

import brute


@functools.lru_cache(maxsize=None)
def parsed(base: str):
    return {
        "posts": brute.parse_posts(brute.read_rows(f"{base}/post_dump.parquet")),
        "passengers": brute.parse_passengers(brute.read_rows(f"{base}/passenger_file.parquet")),
        "medals": brute.parse_medals(brute.read_rows(f"{base}/medal_file.parquet")),
        "tweets": brute.parse_tweets(brute.read_rows(f"{base}/tweet_feed.parquet")),
    }


@functools.lru_cache(maxsize=None)
def answers_for(base: str) -> dict:
    p = parsed(base)
    out = {}
    out.update(brute.post_answers(p["posts"][0]))
    out.update(brute.passenger_answers(p["passengers"][0]))
    out.update(brute.medal_answers(p["medals"][0]))
    out.update(brute.feed_answers(p["tweets"][0]))
    return out
