"""The prefix trie against one built row by row in plain Python."""

import hashlib
import random
from collections import defaultdict

from tickspark.llm.prefix_trie import ordered_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv_id)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    rows = set()
    for path, found in members.items():
        subtree = list(below(path))
        saved = sum((len(members[x]) - 1) * len(x[-1][1]) for x in subtree if x)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(found), len(path), parent, len(found), len(children[path]), sum(not children[x] for x in subtree), saved, digest))
    return rows


def trie_rows(spark, conversations, shards):
    rows = [(k, [{"role": r, "text": t} for r, t in turns]) for k, turns in conversations.items()]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    return [tuple(x) for x in prefix_trie(df, shards).select(*COLUMNS).collect()]


def test_equals_plain_trie(spark):
    rng = random.Random(5)
    turns = [("user", "hi"), ("user", ""), ("", "userhi"), ("assistant", "né\U0001f600"), ("us", "erhi")]
    conversations = {k * 7 % 1000: tuple(rng.choice(turns[: 1 + rng.randrange(5)]) for _ in range(rng.choice([0, 1, 2, 3, 5, 70]))) for k in range(240)}
    conversations |= {2000 + k: (turns[0],) * 40 for k in range(150)}  # many copies, spread over several ranges
    conversations[5000] = (turns[0],) * 90
    expected = plain_trie(conversations)
    for shards in (1, 7, 60):
        found = trie_rows(spark, conversations, shards)
        assert len(found) == len(expected) and set(found) == expected


def test_small_corpora(spark):
    assert trie_rows(spark, {}, None) == []
    only = {4: ()}
    assert set(trie_rows(spark, only, None)) == plain_trie(only)


def test_turns_are_ordered(spark):
    # Invented turns: a null turn number, a repeated one, null role and text, a row without a conversation.
    rows = [(1, 2, "b", "last"), (1, None, None, "first"), (1, 1, "a", "z"), (1, 1, "a", None), (None, 1, "a", "lost"), (1, 1, "a", "z")]
    found = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(x) for x in r.turns]) for r in found] == [(1, [("", "first"), ("a", ""), ("a", "z"), ("a", "z"), ("b", "last")])]
