"""Which sets the near-duplicate join compares: similar ones always, others not for a common phrase."""

import itertools
import random

from tickspark.llm import jaccard

SIZE, ASKED = 100, 9


def families(spark, prefixes):
    rows = [(k, 2 * SIZE, sorted(p)) for k, p in enumerate(prefixes)]
    signed = spark.createDataFrame(rows, "key long, shape int, prefix array<long>")
    return {x["key"]: x["family"] for x in jaccard._families(signed, 75).collect()}


def test_a_common_phrase_makes_no_family(spark):
    # Each set shares one member with each of eight others and one with all.
    count = 60
    prefixes = [{-1} for _ in range(count)]
    for k, step in itertools.product(range(count), range(1, 5)):
        for holder in (k, (k + step) % count):
            prefixes[holder].add(10 * k + step)
    assert families(spark, prefixes) == {}


def test_similar_sets_meet_whatever_they_share(spark):
    # Groups above and below the number of holders up to which pairs are counted.
    rng = random.Random(5)
    prefixes = []
    for group, members in enumerate((2, 5, 12, 18, 25, 40)):
        base = range(1000 * group, 1000 * group + 34)
        prefixes += [{*rng.sample(base, rng.randint(9, 30)), *rng.sample(range(10**6, 10**6 + 60), 2)} for _ in range(members)]
    found = families(spark, prefixes)
    similar = [(a, b) for a, b in itertools.combinations(range(len(prefixes)), 2) if len(prefixes[a] & prefixes[b]) >= ASKED]
    assert len(similar) > 500
    assert all(found[a] == found[b] for a, b in similar)
