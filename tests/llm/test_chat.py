"""Reply trees and conversation texts, read back exactly.  All messages are made up."""

from hypothesis import given, settings
from hypothesis import strategies as st

from wheelyard.llm.chat import format_conversations, read_conversations, reply_chain

ROWS = "conv_id long, turn long, role string, text string, score double, path string"


def read_back(df):
    return {(r["conv_id"], r["path"]): ([tuple(t) for t in r["turns"]], r["loss_text"]) for r in read_conversations(df).collect()}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "a\n<|b", "\\n"]), st.text(alphabet="\\<|>nel\nende😀é", max_size=12)),
                min_size=1, max_size=9))
def test_any_text_survives(spark, said):
    said = said + [("assistant", "<|end|><|role|>user\nx\\")]
    rows = spark.createDataFrame([(1, i, r, t, None, "") for i, (r, t) in enumerate(said)], ROWS)
    assert read_back(format_conversations(reply_chain(rows))) == {
        (1, 1): (said, "".join(t for r, t in said if r == "assistant"))}


def test_best_branch_of_a_tree(spark):
    tree = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 1.0), (1, 3, 1, "assistant", "good", 5.0),
            (1, 4, 3, "user", "thanks", 4.0), (1, 5, 2, "user", "hm", None), (2, 9, 77, "user", "no such parent", None),
            (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0), (None, 1, None, "user", "lost", 1.0)]
    rows = spark.createDataFrame(tree, "conv_id long, node long, parent long, role string, text string, score double")
    one = read_back(format_conversations(rows))
    assert {k: [t for _, t in v[0]] for k, v in one.items()} == {
        (1, 1): ["q", "good", "thanks"], (2, 1): ["no such parent"], (None, 1): ["lost"]}
    two = read_back(format_conversations(rows, best=2))
    assert [t for _, t in two[(1, 2)][0]] == ["q", "poor", "hm"]


def test_nulls_ties_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, 0, "user", "b", None, ""), (1, 0, "user", "a", None, ""), (1, None, None, None, None, ""),
                                  (1, 1, "assistant", "x", None, ""), (1, 1, "assistant", "x", None, "")], ROWS)
    assert read_back(format_conversations(reply_chain(rows))) == {
        (1, 1): ([("", ""), ("user", "a"), ("user", "b"), ("assistant", "x"), ("assistant", "x")], "xx")}
    assert read_back(format_conversations(reply_chain(rows.limit(0)))) == {}
