import random

from pyspark.sql import functions as F

from swaplake.llm.exact_dedup import document_names, drop_duplicates, duplicate_groups


def expected_groups(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def odd_texts():
    rnd = random.Random(2)
    long = "".join(rnd.choice("abc é\n") for _ in range(50_000))
    return [None, "", " ", "A", "a", "É", "é", "same", "SAME", "same ", long, long.upper().replace("É", "é"), long + "x", long[:-1], "x" + long[1:]] + [
        "".join(rnd.choice("ab") for _ in range(rnd.randint(1, 4))) for _ in range(80)
    ]


def test_groups_match_brute_force(spark):
    rows = list(enumerate(odd_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs).collect()}
    assert got == expected_groups(rows)


def test_every_block_size_gives_the_same_groups(spark):
    rnd = random.Random(3)
    rows = [(i, "".join(rnd.choice("ab") for _ in range(rnd.randint(0, 9)))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (1, 3):
        names = {r.doc_id: (r.n, r.name) for r in document_names(docs, size).collect()}
        same_text = {(a, b) for a, s in rows for b, t in rows if s == t}
        assert {(a, b) for a in names for b in names if names[a] == names[b]} == same_text


def test_drop_keeps_columns_and_one_row_of_each_text(spark):
    rows = [(1, "a", 7), (2, "A", 8), (3, "b", 9), (None, "a", 1), (None, None, 2), (3, "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id int")
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select(F.coalesce("keep_id", F.lit(0))).toPandas().iloc[:, 0]) == [2, 8, 9]
    assert drop_duplicates(docs.where("false")).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    rows = [(5, "x"), (5, "y"), (9, "x"), (9, "x"), (None, "y"), (None, "z"), (None, "Z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.lower()) for r in drop_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(5, "y"), (9, "x"), (None, "z")]
    groups = [tuple(r) for r in duplicate_groups(docs).collect()]
    assert sorted(groups, key=str) == sorted(
        [(5, 9, 3, False), (9, 9, 3, False), (9, 9, 3, True), (5, 5, 2, True), (None, 5, 2, False), (None, None, 2, False), (None, None, 2, True)],
        key=str,
    )
