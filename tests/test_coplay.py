"""Artist clusters equal a brute-force pair count and union-find, shared accounts included."""

import itertools
import random
from collections import defaultdict

import pytest

from starmart.operators import coplay


def brute_force(pairs):
    by_user, artists = defaultdict(set), set()
    for u, a in pairs:
        artists.add(a)
        by_user[u].add(a)
    shared = defaultdict(int)
    for s in by_user.values():
        for a, b in itertools.combinations(sorted(s), 2):
            shared[(a, b)] += 1
    parent = {a: a for a in artists}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), c in shared.items():
        if c >= 3:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in artists:
        groups[find(a)].append(a)
    return {a: (min(m), len(m)) for m in groups.values() for a in m}


def made_up_plays(seed):
    """Random listening: three taste groups, a few heavy shared accounts, loners."""
    rnd = random.Random(seed)
    groups = [[f"AR{g}{i:02d}" for i in range(8)] for g in "ABC"]
    pairs = []
    for u in range(60):
        g = groups[u % 3]
        pairs += [(u, a) for a in rnd.sample(g, rnd.randint(1, 5))]
    for u in (100, 101, 102, 103):
        pairs += [(u, a) for a in rnd.sample(groups[0] + groups[1], 12)]
    pairs += [(200, "ARZ00"), (201, "ARZ01")]
    return pairs


def components(spark, pairs, **options):
    fact = spark.createDataFrame(pairs, "user_id int, artist_id string")
    return {r[0]: (r[1], r[2]) for r in coplay.artist_components(fact, **options).collect()}


@pytest.mark.parametrize(("seed", "per_slice"), [(1, 3), (2, 6), (1, 1000)])
def test_components_match_brute_force(spark, seed, per_slice):
    pairs = made_up_plays(seed)
    assert components(spark, pairs, per_slice=per_slice) == brute_force(pairs)


def test_long_chain_and_shared_accounts(spark):
    """250 artists, each linked only to the next, and two accounts that played them all."""
    names = [f"AR{i:03d}" for i in range(250)]
    pairs = [(i, a) for i in range(249) for a in names[i : i + 2]]
    pairs += [(user, a) for user in (9001, 9002) for a in names]
    assert components(spark, pairs, per_slice=50) == {a: ("AR000", 250) for a in names}


def test_no_plays_or_no_users(spark):
    assert components(spark, []) == {}
    assert components(spark, [(None, "AR1"), (1, None), (None, None)]) == {"AR1": ("AR1", 1)}
