import random

import numpy as np

from swaplake.llm.shingle_join import overlap_groups, shingles, similar_sets


def sets_by_definition(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def first_reachable(names, links):
    first = {n: n for n in names}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(first[a], first[b])
            if first[a] != least or first[b] != least:
                first[a] = first[b] = least
                changed = True
    return first


def linked(a, b, percent=80):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def edited_texts(count, seed):
    """Made-up texts: chains of edited copies, a passage that many share, and short and empty ones."""
    rnd = random.Random(seed)
    word = lambda: f"w{rnd.randrange(3000)}"
    passage = [word() for _ in range(40)]
    texts = [None, "", " \n\t", "one", "One", "two words", "two  words ", "a b c d e", "A b c d\x0be f"]
    while len(texts) < count:
        words = [word() for _ in range(rnd.choice([6, 30, 90, 200]))]
        if rnd.random() < 0.4:
            words[3:3] = passage
        for _ in range(rnd.choice([1, 1, 2, 12])):
            texts.append(" ".join(words))
            for _ in range(rnd.randint(0, 1 + len(words) // 60)):
                words[rnd.randrange(len(words))] = word()
    return texts


def test_shingles_follow_definition():
    for text in edited_texts(120, 1):
        assert len(shingles(text)) == len(sets_by_definition(text))
    assert (shingles("A b  c") == shingles("a B\tc\n")).all()
    assert not (shingles("a b") == shingles("b a")).all()


def test_long_text_is_read_whole():
    text = " ".join(str(i) for i in range(400_000))
    assert len(shingles(text)) == 399_996


def test_tree_connects_what_brute_force_connects():
    rnd = random.Random(2)
    for percent in (50, 80, 100):
        sets = []
        for _ in range(40):
            own = {rnd.randrange(400) for _ in range(rnd.choice([1, 5, 20, 60]))}
            for _ in range(rnd.choice([1, 2, 6])):
                sets.append(frozenset(own))
                own = own - {rnd.choice(sorted(own))} | {rnd.randrange(400)}
        sets = sorted(set(sets), key=sorted)
        expected = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if linked(a, b, percent)]
        got = similar_sets([np.array(sorted(s), np.uint64) for s in sets], percent)
        assert all(linked(sets[a], sets[b], percent) for a, b in got)
        assert first_reachable(range(len(sets)), got) == first_reachable(range(len(sets)), expected)


def test_groups_match_brute_force_at_any_block_size(spark):
    texts = edited_texts(260, 3)
    sets = [sets_by_definition(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if linked(a, b)]
    first = first_reachable(range(len(texts)), links)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long").repartition(5)
    for task_shingles in (4_000_000, 500):
        got = overlap_groups(docs, task_shingles=task_shingles).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), first[i]) for i in first}


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(None, text), (None, text), (7, text + " more"), (7, "quite another text"), (4, None), (4, ""), (3, "quite another text")]
    got = overlap_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 46, 7), (None, 46, 7), (7, 47, 7), (7, 1, 3), (4, 0, 4), (4, 0, 4), (3, 1, 3)], key=str
    )
    assert overlap_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
