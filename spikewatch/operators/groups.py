"""Groups of clients that look up largely the same companies.

Clients are compared by the set of companies that they request.  MinHash
bands bring similar sets together, an exact comparison decides on every
link, and linked clients form groups.  Each step is linear in the number of
clients, also if thousands of addresses read the same list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spikewatch.sources.store import stored

# Two sets of similarity 0.5 agree in a band of 3 hashes with probability 1/8, so they
# miss all 64 bands once in 5000 times.
BANDS, ROWS = 64, 3


def company_sets(requests: DataFrame, min_companies: int = 4) -> DataFrame:
    """Each client's distinct companies, as the sorted array ``ciks``; clients with few companies are left out."""
    seen = requests.where(F.col("ip").isNotNull() & F.col("cik").isNotNull()).select("ip", "cik").distinct()
    return seen.groupBy("ip").agg(F.array_sort(F.collect_list("cik")).alias("ciks")).where(F.size("ciks") >= min_companies)


def candidate_pairs(sets: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that agree in a MinHash band.

    Within a band, a set is paired with the first of its bucket and with
    the one before it in order of size: at most two pairs for each set and band,
    however large the bucket is.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.lit(bands * rows - 1)),
        lambda seed: F.array_min(F.transform("ciks", lambda cik: F.xxhash64(seed, cik))),
    )
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda band: F.xxhash64(band, F.slice("hashes", band * rows + 1, rows)))
    buckets = sets.withColumn("hashes", hashes).select("id", F.size("ciks").alias("n"), F.explode(keys).alias("bucket"))
    order = Window.partitionBy("bucket").orderBy("n", "id")
    others = F.array(F.first("id").over(order), F.lag("id").over(order))
    pairs = buckets.select("id", others.alias("others")).select(F.col("id").alias("a"), F.explode("others").alias("b"))
    return pairs.where("b IS NOT NULL AND a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def true_links(sets: DataFrame, pairs: DataFrame, min_shared: float = 0.5) -> DataFrame:
    """The pairs whose shared companies are at least ``min_shared`` of all companies of the two."""
    left, right = (sets.select(F.col("id").alias(x), F.col("ciks").alias(f"{x}_ciks")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("a_ciks", "b_ciks"))
    return both.where(shared >= F.lit(min_shared) * (F.size("a_ciks") + F.size("b_ciks") - shared)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """Connected components of a table of links (``a``, ``b``): the smallest member of each id's component.

    In every round each id's links are moved to the smallest id that it is linked to,
    first for its larger and then for its smaller neighbours, until all links are
    stars around the smallest member.  The number of links never grows, and rounds grow
    with the logarithm of the longest chain.  Every round is a stored table.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        moved = stored(smaller.where("a != b").distinct(), "links")
        if links.exceptAll(moved).isEmpty() and moved.exceptAll(links).isEmpty():
            return moved.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links = moved


def coordinated_clients(requests: DataFrame, min_companies: int = 4, min_shared: float = 0.5) -> DataFrame:
    """Clients in groups of two or more that are linked by largely the same companies.

    Columns: ip, group_ip (the smallest address of the group) and
    ``companies``, the client's number of companies.  Clients with equal sets
    are compared once.  A link can be missed with a small probability; a
    link that is used was always compared exactly.
    """
    clients = stored(company_sets(requests, min_companies), "client-companies")
    # The smallest address of the clients with one set stands for them all.
    sets = stored(clients.groupBy("ciks").agg(F.min("ip").alias("id")), "company-sets")
    members = clients.join(sets, "ciks").select("ip", "id", F.size("ciks").cast("long").alias("companies"))
    groups = components(true_links(sets, candidate_pairs(sets), min_shared))
    placed = members.join(groups, "id", "left").withColumn("group_ip", F.coalesce("component", "id"))
    shared = placed.groupBy("group_ip").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group_ip")
    return placed.join(shared, "group_ip").select("ip", "group_ip", "companies")
