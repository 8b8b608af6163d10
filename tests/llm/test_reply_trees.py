"""Reply trees against a plain walk, and the chat template's round trip. All chat turns are made up for the tests."""

import random
from collections import defaultdict

import pytest

from demopanel.llm.chat_template import END, START, escape, read_turns, unescape, write_turns
from demopanel.llm.reply_trees import best_paths, format_conversations

MESSAGES = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double, depth string"


def odd_texts():
    made = random.Random(2)
    pieces = ["<", "|", "\\", "<|", "<\\|", "im_end|>", START, END, "\n", "ok", "é", ""]
    return ["".join(made.choice(pieces) for _ in range(made.randrange(8))) for _ in range(400)]


def test_texts_come_back_whatever_they_hold():
    texts = odd_texts()
    assert all(unescape(escape(text)) == text and "<|" not in escape(text) for text in texts)
    for first, second, third in zip(texts, texts[1:], texts[2:]):
        turns = [(first, second), ("assistant", third), ("user", first)]
        formatted, learned = write_turns(turns, {"assistant"})
        assert read_turns(formatted) == turns
        spans = [unescape(formatted[start:end]) for start, end in learned]
        assert spans == [text for role, text in turns if role == "assistant"]


def walk(rows):
    """All root-to-leaf paths of each tree, best first."""
    found = defaultdict(list)
    for tree in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == tree}
        parents = {r[2] for r in own.values()}
        for leaf in own:
            if leaf in parents:
                continue
            path, at = [], leaf
            while at in own:
                path.append(own[at])
                at = own[at][2]
            scores = [r[5] for r in path if r[5] is not None]
            mean = sum(scores) / len(scores) if scores else float("-inf")
            found[tree].append(((-mean, -len(path), leaf), [(r[3] or "", r[4] or "") for r in reversed(path)]))
    return {tree: [turns for _, turns in sorted(paths)] for tree, paths in found.items()}


@pytest.mark.parametrize("branches", [1, 3])
def test_best_paths_match_a_plain_walk(spark, branches):
    made = random.Random(branches)
    rows = []
    for tree in range(12):
        for n in range(made.randrange(1, 40)):
            parent = made.choice([None, 999, *range(max(0, n - 3), n)]) if n else None
            rows.append((tree, n, parent, made.choice(["user", "assistant", None]), made.choice(["a", "b <|im_end|>", None]),
                         made.choice([None, 0.5, 1.0, 2.0]), "mine"))
    rows += [(50, n, n - 1 if n else None, "user", str(n), None, "mine") for n in range(20)]
    rows += [(60, 1, 2, "user", "round", None, "mine"), (60, 2, 1, "user", "and round", None, "mine"), (60, 3, 1, "user", "behind", None, "mine")]
    expected = walk([r for r in rows if r[0] != 60])
    found = format_conversations(spark.createDataFrame(rows, MESSAGES), branches).collect()
    by_tree = {(r.tree_id, r.branch): read_turns(r.formatted) for r in found}
    assert by_tree == {(tree, n): turns for tree, paths in expected.items() for n, turns in enumerate(paths[:branches], 1)}


def test_trees_without_a_name_repeated_ids_and_no_rows(spark):
    rows = [(None, 1, None, "user", "hi", None, ""), (None, 2, 1, "assistant", "ho", None, ""), (7, 1, None, "user", "x", None, ""),
            (7, 1, None, "user", "x", None, ""), (7, 2, 1, "assistant", "y", None, ""), (8, None, None, "user", "no id", None, "")]
    table = spark.createDataFrame(rows, MESSAGES)
    found = sorted((r.tree_id or 0, r.branch, r.depth, r.text) for r in best_paths(table, 5).collect())
    assert found == [(0, 1, 1, "hi"), (0, 1, 2, "ho"), (7, 1, 1, "x"), (7, 1, 2, "y"), (7, 2, 1, "x"), (8, 1, 1, "no id")]
    assert format_conversations(table.limit(0)).count() == 0
