"""Preference pairs made up for the test."""

from weekwise.llm.preferences import format_preferences

SCHEMA = "pair_id long, chosen boolean, turn int, role string, text string, prompt string"


def rows(pair, chosen, *turns):
    return [(pair, chosen, n, role, text, "") for n, (role, text) in enumerate(turns)]


def test_prompt_is_the_longest_common_beginning(spark):
    hi, ask = ("user", "Hi"), ("assistant", "Yes?")
    given = rows(1, True, hi, ask, ("user", "A"), ("assistant", "good"), ("user", "thanks")) + rows(1, False, hi, ask, ("user", "A"), ("assistant", "bad"))
    given += rows(2, True, hi, ask) + rows(2, False, hi, ask) + rows(3, True, hi) + rows(4, True, (None, None)) + rows(4, False, (None, "x"))
    given += given[:3] + [(1, None, 0, "user", "ignored", "")] + [(5, c, None, "user", "first", "") for c in (True, False)] + rows(5, True, ask) + rows(5, False, hi)
    found = {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(given, SCHEMA)).collect()}
    assert found[1]["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nYes?<|end|>\n<|user|>\nA<|end|>\n" and found[1]["prompt_turns"] == 3
    assert [tuple(x) for x in found[1]["chosen"]] == [("<|assistant|>\ngood<|end|>\n", True), ("<|user|>\nthanks<|end|>\n", False)]
    assert [tuple(x) for x in found[1]["rejected"]] == [("<|assistant|>\nbad<|end|>\n", True)]
    assert found[2]["prompt_turns"] == 2 and found[2]["chosen"] == found[2]["rejected"] == []
    assert found[3]["prompt"] == "" and len(found[3]["chosen"]) == 1 and found[3]["rejected"] == []
    assert found[4]["prompt"] == "" and [x["text"] for x in found[4]["chosen"]] == ["<||>\n<|end|>\n"]
    assert found[5]["prompt"] == "<|user|>\nfirst<|end|>\n"
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0
