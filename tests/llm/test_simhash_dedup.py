import random

import xxhash

from swaplake.llm.simhash_dedup import drop_near_duplicates, links, near_duplicate_groups, simhash


def simhash_by_definition(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + width] for i in range(len(words) - width + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_matches_definition():
    rnd = random.Random(4)
    texts = [None, "", " \t\n", "one", "one two", "One  two\x0bthree", "É é\xa0x y z", "a b c " * 50]
    texts += [" ".join(rnd.choice(["the", "Cat", "sat", "on", "mat."]) for _ in range(rnd.randint(3, 60))) for _ in range(50)]
    assert [simhash(t) for t in texts] == [simhash_by_definition(t) for t in texts]


def test_long_text_is_read_whole():
    text = " ".join(str(i * i) for i in range(400_000))
    words = text.split()
    assert simhash(text) == simhash_by_definition(text)
    assert simhash(" ".join(words[:-200_000])) != simhash(text)


def near_points(count):
    """Made-up fingerprints: clusters of points a few bits apart, and the extremes."""
    rnd = random.Random(5)
    points = {0, 1, (1 << 64) - 1, 1 << 63, 3 << 62}
    while len(points) < count:
        centre = rnd.getrandbits(64)
        for _ in range(8):
            moved = centre
            for bit in rnd.sample(range(64), rnd.randint(0, 6)):
                moved ^= 1 << bit
            points.add(moved)
    return sorted(points)


def test_links_match_brute_force(spark):
    points = near_points(700)
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    table = spark.createDataFrame(list(zip(signed, range(len(points)))), "fingerprint long, node long")
    for max_bits in (0, 1, 3, 5):
        expected = {(i, j) for i, a in enumerate(points) for j, b in enumerate(points[:i]) if (a ^ b).bit_count() <= max_bits}
        got = {(max(r), min(r)) for r in links(table, max_bits).collect()}
        assert got == expected


def test_groups_and_dropping(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, 0), (3, base.upper(), 1), (9, base + " end", 2), (1, "something else here now", 3), (8, None, 4), (6, "", 5), (None, base, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()}
    assert groups == {5: 3, 3: 3, 9: 3, 1: 1, 8: 6, 6: 6, None: 3}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == [1, 3, 5]
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(400)) for name in ("one", "two", "three"))
    rows = [(5, one), (5, two), (3, one), (3, one), (None, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (5, two), (None, three)], key=str)
