import numpy as np

from swaplake.llm.chat_format import Turn, escape, format_conversations, format_turns, marked_turns, read_turn, unescape
from swaplake.llm.language_id import LanguageProfiles, ngram_counts, ranked
from swaplake.llm.line_dedup import remove_boilerplate
from swaplake.llm.lz_fingerprint import fingerprint, phrase_hashes
from swaplake.llm.quality import BAD, GOOD, estimate, read_text
from swaplake.llm.toxicity import ToxicityModel

# Made-up turns that imitate control strings.
TRICKY = ["", "<|im_end|>", "<\\|", "<\\\\|a<|", "ends with <", "|starts", "\n", "plain"]


def test_turns_read_back_and_spans_cover_texts():
    turns = [Turn(role, text) for text in TRICKY for role in ("user", "assistant", "a\\n\nb", "")]
    done = format_turns(turns)
    assert [read_turn(done.text[a:b]) for a, b in done.turns] == turns
    assert [unescape(done.text[a:b]) for a, b in done.texts] == [t.text for t in turns]
    assert all("<|" not in escape(t) for t in TRICKY)


def test_template_that_rewrites_history_is_found():
    def only_last(turns):
        return "".join(t.text if t is turns[-1] else "..." for t in turns)

    done = format_turns([Turn("user", "one"), Turn("assistant", "two")], only_last)
    assert done.rewrites_history and not done.turns and done.text == "...two"
    assert not format_turns([], marked_turns).rewrites_history


def test_conversations_with_nulls(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, None, None), (1, 1, "assistant", "b"), (None, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_conversations(table).collect()}
    assert len(got[1].turns) == 3 and len(got[1].loss) == 2 and len(got[None].turns) == 1
    assert format_conversations(table.where("false")).count() == 0


def test_turns_without_a_conversation_are_formatted_apart(spark):
    # Made-up turns.
    table = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "user", "b"), (1, 0, "user", "c")], "conv_id long, turn int, role string, text string")
    assert sorted((r.conv_id or 0, len(r.turns)) for r in format_conversations(table).collect()) == [(0, 1), (0, 1), (1, 1)]


def test_conversations_are_rendered_once_for_all_columns(spark, scratch):
    def logged(turns):
        with open(f"{scratch}/calls", "a") as calls:
            calls.write(".")
        return marked_turns(turns)

    # Made-up turns.
    table = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn int, role string, text string")
    done = format_conversations(table, logged)
    assert done.selectExpr("length(formatted)", "size(turns)", "size(loss)", "rewrites_history").first()[1:] == (2, 1, False)
    with open(f"{scratch}/calls") as calls:
        assert len(calls.read()) == 1 + 3 * 2


def test_phrases_match_definition():
    for text in ("", "a", "aaaaaa", "abababab" * 9, "é" * 20):
        seen, start, data = set(), 0, text.encode()
        for end in range(1, len(data) + 1):
            if data[start:end] not in seen:
                seen.add(data[start:end])
                start = end
        assert len(set(phrase_hashes(data).tolist())) == len(seen)
    assert fingerprint(None) == fingerprint("") != fingerprint("a")


def test_nearest_profile():
    texts = {"en": "the cat and the hat", "de": "der hund und die katze"}
    model = LanguageProfiles({k: ranked(*ngram_counts(t)) for k, t in texts.items()})
    assert [model.predict(t)[0] for t in (*texts.values(), "12 !", None, "")] == ["en", "de", "und", "und", "und"]
    assert model.predict(texts["en"])[1] == 1.0


def test_toxic_sentence_is_located():
    # Made-up texts; "zounds" marks the toxic ones.
    clean = [f"Word{i} is here. All is well{i}." for i in range(60)]
    toxic = [f"Word{i} is here. You zounds{i % 3} you. All is well{i}." for i in range(60)]
    model = ToxicityModel.fit(clean + toxic, np.repeat([0, 1], 60), np.ones(120))
    assert model.score("New text. Nothing here.") < 0.1 and model.score(None) == model.score("") == 0
    assert model.offending("Some text. You zounds1 there. The end.") == ["You zounds1 there"]


def test_votes_are_weighed_by_accuracy():
    rng = np.random.default_rng(1)
    good = rng.random(4000) < 0.8
    votes = np.stack([np.where(rng.random(4000) < right, good, ~good) for right in (0.95, 0.9, 0.85, 0.6)], 1)
    belief = estimate(np.where(votes, GOOD, BAD), np.ones(4000))
    assert ((belief > 0.5) == good).mean() > 0.93
    assert len(read_text(None)[1]) == len(read_text(" \n")[1]) == 0


def test_boilerplate_keeps_one_occurrence(spark):
    rows = [(i, f"own {i}\n shared \n\nown {i}", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, "one site only", "site1") for i in range(30)] + [(200, None, None), (201, "", "s"), (None, "shared", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_boilerplate(docs).collect()}
    assert got[0] == ("own 0\n shared \n\nown 0", 0)
    assert all(got[i] == (f"own {i}\n\nown {i}", 1) for i in range(1, 24))
    assert got[100] == got[129] == ("one site only", 0)
    assert got[200] == (None, 0) and got[201] == ("", 0) and got[None] == ("shared", 0)
