import random
import re
from collections import Counter

from swaplake.llm.spelling import near_pairs, variant_groups, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def groups_by_definition(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    return rows


def made_up_words(count, seed, letters="abé", sizes=(2, 7)):
    rnd = random.Random(seed)
    return {"".join(rnd.choice(letters) for _ in range(rnd.randint(*sizes))): rnd.choice([3, 3, 4, 6, 12, 30, 90]) for _ in range(count)}


def test_near_pairs_match_brute_force(spark):
    for counts in (made_up_words(350, 1), made_up_words(300, 2, "ab", (6, 12))):
        table = spark.createDataFrame(list(counts.items()), "word string, n long")
        got = [(r.a, r.b) for r in near_pairs(table).collect()]
        words = sorted(counts)
        expected = {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)}
        assert len(got) == len(expected) and {tuple(sorted(p)) for p in got} == expected


def test_groups_match_brute_force(spark):
    counts = made_up_words(300, 3) | {f"chain{'x' * i}": 3 * 2**i for i in range(9)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in variant_groups(table).collect()} == groups_by_definition(counts)


def test_counts_of_words_in_texts(spark):
    rnd = random.Random(4)
    texts = [None, "", "12 34", "Éclair éclair ÉCLAIR Ωmega word-word WORD's"] * 3
    texts += [" ".join(rnd.choice(["Letter", "letters", "words", "tiny", "naïve"]) for _ in range(50)) for _ in range(20)]
    texts.append("longer, " * 200_000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter(
        re.sub("[A-Z]", lambda m: m.group().lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    expected = {(w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {tuple(r) for r in word_counts(docs).collect()} == expected
    assert variant_groups(word_counts(docs.where("false"))).count() == 0
