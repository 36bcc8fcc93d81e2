import random

from swaplake.llm.source_mix import mix, mix_plan


def shared_out(sizes, cap=3):
    """Targets by the stated rounds: share by weight, stop at the limit, share the excess among the rest."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, unfilled = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-6 and unfilled:
        total = sum(weight[s] for s in unfilled)
        for s in unfilled:
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(unfilled):
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                unfilled.remove(s)
    return target


def made_up_docs():
    rnd = random.Random(6)
    rows = []
    for source, count in {"a": 2000, "é": 40, "Z": 10, None: 300, "b\x85": 1, "empty": 3}.items():
        for _ in range(count):
            words = 0 if source == "empty" else rnd.randint(1, 30)
            rows.append((len(rows), source, " ".join(["w\xa0w"] * words) if words else None))
    return rows


def test_targets_match_rounds_of_sharing(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split(" ")) * (text is not None)
    expected = shared_out(sizes)
    assert len(plan) == len(rows)
    taken = {}
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert abs(row.target - expected[row.source]) < 1e-6 * max(1, expected[row.source])
        assert 0 <= row.copies <= 3
        taken[row.source] = taken.get(row.source, 0) + row.copies * row["size"]
    for source in ("a", None):
        assert abs(taken[source] - expected[source]) < 0.15 * expected[source]


def test_mix_repeats_whole_rows_and_reruns_agree(spark):
    docs = spark.createDataFrame(made_up_docs(), "doc_id long, source string, text string")
    docs = docs.selectExpr("*", "doc_id AS rates", "'x' AS size")
    first, again = (mix(docs).groupBy("doc_id").count().collect() for _ in range(2))
    assert sorted(first) == sorted(again)
    assert mix(docs).columns == docs.columns
    planned = {r.doc_id: r.copies for r in mix_plan(docs).collect() if r.copies}
    assert {r.doc_id: r["count"] for r in first} == planned
    assert mix(docs.where("false")).count() == 0
    assert mix(docs.where("text IS NULL")).count() == 0
