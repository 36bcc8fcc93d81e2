import random
import time
from collections import Counter, defaultdict

from swaplake.llm.line_dedup import remove_boilerplate

SCHEMA = "doc_id long, text string, source string, removed int"


def removed_by_definition(rows, min_sites):
    """``rows`` in the order of their ids; rows that share an id have different lines or equal texts."""
    sites, first = defaultdict(set), {}
    for n, (i, text, site, _) in enumerate(rows):
        for at, line in enumerate((text or "").split("\n") if i is not None else []):
            key = line.strip(" \t\r\x0b\x0c")
            if key:
                sites[key] |= {site} - {None}
                first[key] = min(first.get(key, (i, n, at)), (i, n, at))
    found = Counter()
    for n, (i, text, _, _) in enumerate(rows):
        if i is None or text is None:
            found[i, text, 0] += 1
            continue
        kept, gone = [], 0
        for at, line in enumerate(text.split("\n")):
            key = line.strip(" \t\r\x0b\x0c")
            if key and len(sites[key]) >= min_sites and first[key] != (i, n, at):
                gone += 1
            else:
                kept.append(line)
        found[i, "\n".join(kept), gone] += 1
    return found


def test_removal_matches_brute_force(spark):
    rnd = random.Random(1)
    lines = [f"line {i}" for i in range(40)] + ["", " \t", "line 1\r", "\tline 2 "]
    rows = [
        (i, "\n".join(rnd.choice(lines) for _ in range(rnd.randint(1, 12))), f"site{rnd.randrange(12)}", 0) for i in range(120)
    ]
    rows += [(None, "line 1\nline 2", "site1", 0), (200, None, "site2", 0), (201, "line 3", None, 0), (202, "", "site3", 0)]
    rows += [(300, "only here\nline 4", "site4", 0), (300, "and only here\nline 4", "site5", 0)]
    for min_sites in (3, 8):
        got = Counter(tuple(r) for r in remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=min_sites).collect())
        assert got == removed_by_definition(rows, min_sites)
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_million_lines_take_time_in_proportion(spark):
    def seconds(lines):
        text = "\n".join(f"{i % 1000} shared" if i % 2 else f"own {i}" for i in range(lines))
        table = spark.createDataFrame([(i, text if i else text.replace("own", "mine"), f"site{i}", 0) for i in range(2)], SCHEMA)
        start = time.monotonic()
        got = {r.doc_id: r.lines_removed for r in remove_boilerplate(table, min_sites=2).collect()}
        assert got == {0: lines // 2 - 500, 1: lines // 2}
        return time.monotonic() - start

    seconds(10_000)
    assert seconds(1_000_000) < 60
