"""URL rules by host and path, looked up in a cascade of Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.spans import BASE, mix
from riskloom.llm.store import stored
from riskloom.sources.tables import read_parquet

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
PROBES, BITS_PER_KEY = 7, 10  # about one key in a hundred passes by chance


def places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each key in the filter of one level."""
    first = mix(keys.astype(np.int64).view(np.uint64) + np.uint64(level * BASE % 2**64))
    step = mix(first) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(bits)


def passes(packed: bytes, keys: np.ndarray, level: int) -> np.ndarray:
    bits = np.frombuffer(packed, np.uint8)
    at = places(keys, level, 8 * len(bits))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)


def contains(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that turns it away decides, by turns for no and yes."""
    answer = np.full(len(keys), len(levels) % 2 == 1)
    going = np.arange(len(keys))
    for level, packed in enumerate(levels):
        on = passes(packed, keys[going], level)
        answer[going[~on]] = level % 2 == 1
        going = going[on]
    return answer


def bloom(keys: DataFrame, level: int, count: int) -> bytes:
    """The filter of one level, put together from the bits that each part of ``keys`` sets."""
    size = max(8, -(-count * BITS_PER_KEY // 8))

    def bits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = np.unique(places(frame["key"].to_numpy(), level, 8 * size)).astype(np.int64)
            yield pd.DataFrame({"byte": at >> 3, "bit": 1 << (at & 7)})

    packed = np.zeros(size, np.uint8)
    for row in keys.mapInPandas(bits, "byte long, bit long").groupBy("byte").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        packed[row["byte"]] = row["bits"]
    return packed.tobytes()


def cascade(listed: DataFrame, universe: DataFrame, largest: int = 64 << 20) -> list[bytes]:
    """Filters that answer exactly for every key of ``universe`` (column ``key``, long) whether ``listed`` holds it.

    The first filter holds the listed keys, the next the other keys that pass it
    by chance, the next the listed keys that pass that one, and so on until none
    passes.  A level beyond ``largest`` bytes raises an error: join such lists.
    """
    inside = stored(listed.select("key").distinct())
    outside = universe.select("key").distinct().join(inside, "key", "left_anti")
    levels, turn = [], (inside, outside)
    while True:
        held, others = turn
        count = held.count()
        if not count:
            return levels or [bytes(8)]
        if count * BITS_PER_KEY > 8 * largest:
            raise ValueError(f"a filter of {count} keys is too large to send to every worker")
        level, packed = len(levels), bloom(held, len(levels), count)
        levels.append(packed)
        chance = F.pandas_udf(lambda key: pd.Series(passes(packed, key.to_numpy(), level)), "boolean")
        turn = stored(others.filter(chance("key"))), held


def parsed(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` by the longest rule that fits ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A
    rule fits its host and all subdomains where the path starts with the rule's;
    of equally long rules the one with the longer host wins.  A URL's candidates
    are its host suffixes with its path prefixes, of the sizes that occur in the
    rules.  One cascade tells which candidates are rules, a second which of these
    block.  URLs without a rule, null ones included, are allowed.  Columns of the
    added names are replaced.
    """
    key = lambda column: F.xxhash64(column)
    rules = stored(rules.select("verdict", F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"),
                                key(F.concat("host", "path")).alias("key")).distinct())
    shapes = [(r.labels, r.length) for r in rules.select("labels", "length").distinct().sort("labels", "length").collect()]
    host, path = parsed()
    rows = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    options = [F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, n)))
               for labels, n in shapes]
    options = F.array_compact(F.array(*options)) if options else F.array().cast("array<string>")
    keys = rows.select(F.explode(options).alias("option")).select(key("option").alias("key")).distinct()
    listed = cascade(rules, keys)
    blocked = cascade(rules.filter("verdict = 'block'"), rules)

    def chosen(levels: list[bytes]) -> F.Column:
        return F.pandas_udf(lambda keys: pd.Series(np.split(
            contains(levels, np.concatenate([*keys, np.empty(0, np.int64)])), np.cumsum(keys.map(len))[:-1])), "array<boolean>")

    hashes = F.transform("_options", key)
    rows = rows.withColumn("_options", F.array_distinct(options)).withColumn("_is_rule", chosen(listed)(hashes))
    fits = F.filter(F.arrays_zip("_options", "_is_rule"), lambda x: x["_is_rule"])
    size = lambda x: F.struct(F.length(x["_options"]).alias("all"), F.length(F.substring_index(x["_options"], "/", 1)).alias("host"),
                               x["_options"].alias("rule"))
    rows = rows.withColumn("rule", F.array_max(F.transform(fits, size))["rule"])
    is_blocked = F.pandas_udf(lambda key: pd.Series(contains(blocked, key.to_numpy())), "boolean")
    verdict = F.when(F.col("rule").isNotNull() & is_blocked(key("rule")), "block").otherwise("allow")
    return rows.withColumn("verdict", verdict).drop("_options", "_is_rule")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their URLs."""
    pages = read_parquet(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
