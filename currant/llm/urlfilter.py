"""URL rules looked up in cascades of Bloom filters.

A rule is a host and a path prefix, such as ``example.org/es/``; it fits the
host and its subdomains.  Each page offers the few keys that could be a rule,
and a cascade tells exactly which of them are: its first filter holds the
listed keys, the next one those other keys of the corpus that pass the first by
mistake, the third one the listed keys that pass the second, and so on until
none is left.  Filters are literals in the query, so pages are judged in the
scan, without a join or a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from currant.llm.tables import stored, unused

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; otherwise empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; otherwise empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The keys by which any of the rules could fit: as many last labels of the
    host and first characters of the path as some rule has."""
    shapes = sorted({(rule.partition("/")[0].count(".") + 1, len(rule) - len(rule.partition("/")[0])) for rule in rules})
    labels = F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1
    return F.filter(F.array(*[F.when((labels >= n) & (F.length(path) >= size), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size)))
                              for n, size in shapes]), lambda key: key.isNotNull())


class Bloom:
    """One filter: ``hashes`` bits for each key among ``8 * len(data)``."""

    def __init__(self, keys: DataFrame, count: int, rate: float, level: int):
        self.level = level
        self.hashes = max(1, round(-math.log2(rate)))
        self.size = 8 * math.ceil(max(64, count * -math.log(rate) / math.log(2) ** 2) / 8)
        bits = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("bit"))
        held = bytearray(self.size // 8)
        for byte, value in bits.groupBy(F.expr("bit div 8")).agg(F.bit_or(F.expr("shiftleft(1, cast(bit % 8 as int))"))).collect():
            held[byte] = value
        self.data = bytes(held)

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), key), F.lit(self.size)) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        """Whether all of the key's bits are set."""
        found = F.lit(True)
        for place in self._places(key):
            byte = F.conv(F.hex(F.substring(F.lit(self.data), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            found = found & (F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1)
        return found


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe`` (a table of distinct keys in the column ``key``).

    The bits grow with the list, and with the logarithm of the universe.
    """

    def __init__(self, universe: DataFrame, size: int, listed: Sequence[str]):
        spark = universe.sparkSession
        self.levels: list[Bloom] = []
        inside = spark.createDataFrame([(key,) for key in sorted(set(listed))], "key string")
        held, others = inside, universe.join(F.broadcast(inside), "key", "left_anti")
        # About as many other keys as listed ones pass the first filter, and half of the rest each later one.
        rate = min(0.5, max(len(listed), 1) / max(size, 1))
        count = len(set(listed))
        while count:
            self.levels.append(Bloom(held, count, rate, len(self.levels)))
            held, others = stored(others.where(self.levels[-1].holds(F.col("key"))), "url-keys"), held
            count, rate = held.count(), 0.5

    def holds(self, key: Column) -> Column:
        """Passing an odd number of filters before the first refusal means that the key is listed."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.holds(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def judge(pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Judge every page's url by the longest rule that fits: all columns of
    ``pages``, then ``host``, ``path``, ``rule`` and ``verdict`` in place of any of these names.

    A rule is a host and a path from its first slash on.  The two lists are
    disjoint and are held by the caller, so their size is known.  Where no rule
    fits, ``rule`` is null and the verdict is ``otherwise``, as for a key that
    is in neither cascade.  A null url, or one without ``://``, has an empty
    host and path.  Repeated rows are judged alike.
    """
    if set(allowed) & set(blocked):
        raise ValueError("a rule is both allowed and blocked")
    rules = [*allowed, *blocked]
    if not all("/" in rule for rule in rules):
        raise ValueError("a rule needs a path, at least /")
    address = F.col(url)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    if not rules:
        return pages.select(*kept, host_of(address).alias("host"), path_of(address).alias("path"), F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    universe = stored(pages.select(F.explode(rule_keys(host_of(address), path_of(address), rules)).alias("key")).distinct(), "url-universe")
    size = universe.count()
    allow, block = Cascade(universe, size, allowed), Cascade(universe, size, blocked)
    found, host, path = unused(pages, "found"), host_of(address), path_of(address)
    judged = pages.withColumn(found, F.array_max(F.transform(
        F.filter(F.transform(rule_keys(host, path, rules), lambda key: F.struct(
            F.length(key).alias("size"), key.alias("rule"), allow.holds(key).alias("allow"), block.holds(key).alias("block"))),
            lambda k: k["allow"] | k["block"]), lambda k: k)))
    return judged.select(*kept, host.alias("host"), path.alias("path"), F.col(found)["rule"].alias("rule"),
                         F.when(F.col(found)["allow"], "allow").when(F.col(found)["block"], "block").otherwise(otherwise).alias("verdict"))
